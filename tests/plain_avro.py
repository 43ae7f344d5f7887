"""A plain-Python reader and writer of bare activity records, used as the brute-force check."""

from __future__ import annotations

import struct


class Malformed(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    raw = 0
    for k in range(max_bytes):
        if pos + k >= len(buf):
            raise Malformed("cut short")
        b = buf[pos + k]
        raw |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            return raw, pos + k + 1
    raise Malformed("varint too long")


def _unzigzag64(raw: int) -> int:
    raw &= (1 << 64) - 1
    return (raw >> 1) ^ -(raw & 1)


def _string(buf: bytes, pos: int) -> tuple[str, int]:
    raw, pos = _varint(buf, pos, 10)
    length = _unzigzag64(raw)
    if length < 0 or pos + length > len(buf):
        raise Malformed("bad length")
    try:
        text = buf[pos:pos + length].decode("utf-8")
    except UnicodeDecodeError as exc:
        raise Malformed("utf-8") from exc
    return text, pos + length


def read_record(buf: bytes | None):
    """(outcome, fields) for one value, following the same rules as the Spark decoder."""
    if buf is None:
        return "null_value", None
    if len(buf) == 0:
        return "empty", None
    try:
        email, pos = _string(buf, 0)
        address, pos = _string(buf, pos)
        if pos + 24 > len(buf):
            raise Malformed("doubles cut short")
        d = struct.unpack_from("<3d", buf, pos)
        raw, pos = _varint(buf, pos + 24, 5)
        raw &= 0xFFFFFFFF
        m = (raw >> 1) ^ -(raw & 1)
    except Malformed:
        return "malformed", None
    outcome = "ok" if pos == len(buf) else "trailing_bytes"
    return outcome, (email, address, d[0], d[1], d[2], m)


def _write_varint(z: int) -> bytes:
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def write_record(email: str, address: str, a: float, b: float, c: float, m: int) -> bytes:
    out = bytearray()
    for s in (email, address):
        data = s.encode("utf-8")
        out += _write_varint(len(data) * 2) + data
    out += struct.pack("<3d", a, b, c)
    out += _write_varint(((m << 1) ^ (m >> 31)) & 0xFFFFFFFF)
    return bytes(out)
