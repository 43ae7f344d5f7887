"""Finding credentials in texts: keywords first, patterns only where a keyword was seen."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.llm.word_hashes import text_bytes

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
# Thirty random characters and six that encode their CRC-32.
CHECKED_TOKEN = re.compile("(?:gh[opsru]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
LEAST_VALUE, LEAST_ACCESS_KEY, LEAST_HEX = 8, 16, 32
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("gho_", "ghp_", "ghs_", "ghr_", "ghu_", "npm_"),
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX = np.zeros(256, dtype=bool)
HEX[[ord(x) for x in "0123456789abcdef"]] = True


def checksum(value: str) -> str:
    """CRC-32 of the value in six digits of base 62."""
    left, digits = zlib.crc32(value.encode()), ""
    while len(digits) < 6:
        left, digit = divmod(left, 62)
        digits = DIGITS[digit] + digits
    return digits


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def keyword_spans(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the matches that begin with a keyword."""
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    found, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in keywords.iter(lowered):
        start = last - length + 1
        if start < done[kind]:
            continue  # inside the match before
        pattern = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "checked": CHECKED_TOKEN}[kind]
        match = pattern.match(text, start)
        if not match:
            continue
        done[kind] = match.end()
        if kind == "assign":
            valid = len(match[2]) >= LEAST_VALUE
        elif kind == "access":
            valid = len(match[0]) >= LEAST_ACCESS_KEY
        else:
            valid = checksum(match[1]) == match[2]
        if valid:
            found.append((start, KINDS.index(kind), match.end()))
    return found


def hex_runs(data: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Long runs of hexadecimal digits by text, as byte ranges within it."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = HEX[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    found: dict[int, list[tuple[int, int]]] = {}
    # Neighbouring texts may have one run in common; each text gets its part.
    for start, end in zip(*(x[ends - starts >= LEAST_HEX].tolist() for x in (starts, ends))):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        while text < len(bounds) - 1 and bounds[text] < end:
            low, high = max(start, int(bounds[text])), min(end, int(bounds[text + 1]))
            if high - low >= LEAST_HEX:
                found.setdefault(text, []).append((low - int(bounds[text]),
                                                   high - int(bounds[text])))
            text += 1
    return found


def secrets_in(text: Column) -> Column:
    """The credentials in a whole text, as an array of (kind, start, end) in order.

    Positions count characters from 0, the end is exclusive. Kinds are ``assign`` (a value of 8 or
    more characters given to a name such as password), ``access`` (AKIA access keys of 16 or more
    characters), ``hex`` (32 or more lower-case hexadecimal digits) and ``checked`` (tokens whose
    last six characters are a valid checksum of the rest). Within a kind matches do not overlap
    and the leftmost comes first; a match that is too short or has a wrong checksum is dropped.
    Null and empty texts have an empty array.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keywords = _keywords()
        for texts in batches:
            runs = hex_runs(*text_bytes(texts))
            found = []
            for k, value in enumerate(texts.to_pylist()):
                spans = keyword_spans(value, keywords) if value else []
                for start, end in runs.get(k, ()):
                    before = len(value.encode("utf-8")[:start].decode("utf-8"))
                    spans.append((before, KINDS.index("hex"), before + end - start))
                found.append([{"kind": KINDS[kind], "start": start, "end": end}
                              for start, kind, end in sorted(spans)])
            yield pa.array(found, span_type)

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                    ("end", pa.int64())]))
    return F.arrow_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>")(text)
