"""Hashes of the words and word runs of whole texts, computed for a batch of texts at once.

Texts stay UTF-8 bytes: a word is a run of bytes that a table marks as word bytes, so finding
words and hashing them are array operations over the batch. Hashes are 64-bit; two different
word runs share one with probability of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed in one step; bounds the memory of the working arrays.
STEP_BYTES = 1 << 19
# Bytes of text worked on together by callers that go through a batch in slices.
SLICE_BYTES = 1 << 20

# ASCII A-Z become a-z; every other byte stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _byte_table(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first:last + 1] = False
    return table


# Words between ASCII white space.
SPACED_WORDS = _byte_table([(0x20, 0x20), (0x09, 0x0D)])
# Words of digits, ASCII letters (lower-cased first) and all non-ASCII characters.
ALNUM_WORDS = _byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
# Factor of each position of a word run.
PLACE_VALUES = mix(np.arange(1001, 1065, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``size``, kept for later calls."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, STEP_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins, with the end last. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together, or of one longer text."""
    found, first = [], 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        found.append((first, last))
        first = last
    return found


def word_places(data: np.ndarray, bounds: np.ndarray,
                word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of the lower-cased texts in order, and the byte after its last."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the number of the first word of each text.

    The second array has one more entry, the number of words.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    data = LOWER[data]
    starts, stops = word_places(data, bounds, word_bytes)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(stops, starts[first] + STEP_BYTES, side="right")), first + 1)
        low, high = starts[first], stops[last - 1]
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[first:last] - low
        hashes[first:last] = (sums[stops[first:last] - low] - sums[begin]) * down[begin]
        first = last
    return mix(hashes), np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words (also across texts; callers pick)."""
    count = max(len(words) - length + 1, 0)
    total = np.full(count, length, dtype=np.uint64)
    for place in range(length):
        total += words[place:place + count] * PLACE_VALUES[place % len(PLACE_VALUES)]
    return mix(total)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words, but not none, has its whole word sequence as its only run.
    """
    words, firsts = word_hashes(data, bounds, SPACED_WORDS)
    runs = run_hashes(words, length)
    sets = []
    for first, last in zip(firsts[:-1], firsts[1:]):
        if last - first >= length:
            sets.append(np.unique(runs[first:last - length + 1]))
        else:
            sets.append(run_hashes(words[first:last], int(last - first)) if last > first
                        else runs[:0])
    return sets
