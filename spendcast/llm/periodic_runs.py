"""Stretches of a text that repeat a phrase over and over, found exactly, and the text without them.

A run is a stretch of consecutive words with a smallest period (words that far apart are equal) that
no neighbouring word extends. Every run of four periods or more holds a place of a grid, three
periods wide, from where two whole words agree with those one period on. Only there a grammar of the
text tells how far the agreement reaches to both sides, which gives the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.llm.phrase_grammar import PhraseGrammar
from spendcast.llm.word_hashes import mix, slices, text_bytes

LEAST_PERIODS = 4
LEAST_WORDS = 6


def runs_in(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and period of all runs of four periods and six symbols or more.

    Symbols are whole numbers from 0. Both the first and the last occur once. No run has more than
    ``longest`` symbols. Runs come in order of start, then period.
    """
    pairs = mix(symbols[:-1].astype(np.uint64) * np.uint64(len(symbols) + 1)
                + symbols[1:].astype(np.uint64))
    places, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = (LEAST_PERIODS - 1) * period - 1
        later = pairs[period::grid]
        found = np.flatnonzero(pairs[::grid][:len(later)] == later)
        if len(found):
            places.append(found * grid)
            periods.append(np.full(len(found), period))
    if not places:
        return (np.zeros(0, dtype=np.int64),) * 3
    place, period = np.concatenate(places), np.concatenate(periods)
    grammar = PhraseGrammar(symbols)
    end = place + period + grammar.agreement(place, place + period)
    start = place + 1 - grammar.agreement(place, place + period, forward=False)
    long = end - start >= np.maximum(LEAST_PERIODS * period, LEAST_WORDS)
    start, end, period = (x[long] for x in (start, end, period))
    # A run is also found by multiples of its period, with the same ends.
    order = np.lexsort((period, end, start))
    start, end, period = (x[order] for x in (start, end, period))
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = (x[first] for x in (start, end, period))
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _kept(count: int, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which symbols lie in no run, or only in first periods."""
    edges = np.zeros(count + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) == 0


def _collapse(texts: list[bytes]) -> Iterator[dict]:
    """Runs and remaining words of each text."""
    words = [x.split() for x in texts]  # at the same white space as named below
    counts = np.array([len(x) for x in words])
    firsts = np.cumsum(counts + 1) - counts  # one symbol of its own before each text, and a last one
    codes = pd.factorize(np.array([w for x in words for w in x] + [None], dtype=object)[:-1])[0]
    total = int(counts.sum()) + len(texts) + 1
    symbols = np.arange(total, dtype=np.int64) + len(codes)
    inside = np.ones(total, dtype=bool)
    inside[np.append(firsts - 1, total - 1)] = False
    symbols[inside] = codes
    start, end, period = runs_in(symbols, int(counts.max(initial=0)))
    kept = _kept(total, start, end, period)
    bounds = np.searchsorted(start, np.append(firsts, total))
    for own, first, low, high in zip(words, firsts.tolist(), bounds[:-1], bounds[1:]):
        runs = [{"start": s - first, "length": e - s, "period": p} for s, e, p in zip(
            *(x[low:high].tolist() for x in (start, end, period)))]
        left = compress(own, kept[first:first + len(own)].tolist()) if runs else own
        yield {"n_words": len(own), "runs": runs, "collapsed": b" ".join(left).decode("utf-8")}


def periodic_runs(text: Column) -> Column:
    """The runs of a whole text, and the text with only the first period of each.

    Words are separated by ASCII white space and compared exactly. Runs have four periods and six
    words or more. The result is a struct of ``n_words``, ``runs`` (start, length and period in words
    from 0, in order of start, then period) and ``collapsed`` (the words that no run contains after
    its first period, joined by one space). Null and empty texts have no words, no runs and an empty
    ``collapsed``. The memory needed grows with the longest text.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, bounds = text_bytes(texts)
            found = []
            for low, high in slices(bounds):
                found += _collapse([data[bounds[k]:bounds[k + 1]].tobytes()
                                    for k in range(low, high)])
            yield pa.array(found, found_type)

    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    found_type = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run_type)),
                            ("collapsed", pa.string())])
    return F.arrow_udf(scan, "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,"
                             "period:bigint>>,collapsed:string>")(text)
