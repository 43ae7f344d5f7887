"""Finding benchmark passages in training texts by winnowed fingerprints.

A text is cut into windows of neighbouring words. A window's fingerprint is the least hash of the
short word runs in it (winnowing; Schleimer et al., 2003), so neighbouring windows mostly share
theirs and few have to be looked up, yet equal windows always have equal fingerprints. Where a
fingerprint is known from the benchmark, the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.word_hashes import ALNUM_WORDS, run_hashes, slices, text_bytes, word_hashes

# Bytes of benchmark text that are held in memory at once; a larger benchmark is searched for in
# several blocks of about this size.
BLOCK_BYTES = 32 << 20


def _fingerprints(words: np.ndarray, window: int, run: int) -> np.ndarray:
    """The least hash of the runs of ``run`` words within each window."""
    runs = run_hashes(words, run)
    count = max(len(words) - window + 1, 0)
    least = runs[:count].copy()
    for shift in range(1, window - run + 1):
        np.minimum(least, runs[shift:shift + count], out=least)
    return least


def _among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in the ordered array, and where."""
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[place] == values, place


class PassageIndex:
    """Windows of a block of benchmark items, by length: all of ``window`` words, or whole items
    that have fewer."""

    def __init__(self, texts: pa.Array, window: int, run: int) -> None:
        data, bounds = text_bytes(texts)
        words, firsts = word_hashes(data, bounds, ALNUM_WORDS)
        sizes = np.diff(firsts)
        self.run = run
        self.windows = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            inside = sizes >= window if length == window else sizes == length
            counts = np.where(inside, sizes - length + 1, 0)
            items = np.repeat(np.arange(len(sizes)), counts)
            starts = np.arange(len(items)) - np.repeat(np.cumsum(counts) - counts, counts) \
                + firsts[items]
            hashes = run_hashes(words, length)[starts]
            order = np.lexsort((items, hashes))
            known, begins = np.unique(hashes[order], return_index=True)
            prints = _fingerprints(words, length, min(run, length))[starts]
            self.windows[length] = (np.unique(prints), known, np.append(begins, len(order)),
                                    items[order])

    def find(self, words: np.ndarray,
             firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word lies in a benchmark window, and the pairs (text, item) that meet."""
        change = np.zeros(len(words) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        for length, (prints, known, begins, items) in self.windows.items():
            least = _fingerprints(words, length, min(self.run, length))
            if not len(least):
                continue
            new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            repeats = np.diff(np.append(new, len(least)))
            starts = np.flatnonzero(np.repeat(_among(least[new], prints)[0], repeats))
            starts = starts[text_of[starts] == text_of[starts + length - 1]]
            if not len(starts):
                continue
            total = np.zeros(len(starts), dtype=np.uint64)
            for k in range(0, len(starts), 1 << 16):
                part = starts[k:k + (1 << 16)]
                rows = words[part[:, None] + np.arange(length)]
                total[k:k + len(part)] = run_hashes_of_rows(rows)
            equal, place = _among(total, known)
            starts, place = starts[equal], place[equal]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            met = np.unique(np.stack([text_of[starts], place], axis=1), axis=0)
            counts = begins[met[:, 1] + 1] - begins[met[:, 1]]
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            pairs.append(np.stack([np.repeat(met[:, 0], counts),
                                   items[np.repeat(begins[met[:, 1]], counts) + at]], axis=1))
        found = np.unique(np.concatenate(pairs), axis=0)
        return np.cumsum(change[:-1]) > 0, found[:, 0], found[:, 1]


def run_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    """``run_hashes`` of each row of words as one run."""
    length = rows.shape[1]
    return run_hashes(rows.ravel(), length)[::length] if len(rows) else rows[:, 0]


FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _find_block(rows: DataFrame, ids: list[str | None], index: PassageIndex) -> DataFrame:
    """``rows`` (with a last column ``text``) with the passages of one benchmark block."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, index))
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = shared.value
        for batch in batches:
            data, bounds = text_bytes(batch.column(batch.num_columns - 1))
            for first, last in slices(bounds):
                part = bounds[first:last + 1]
                words, firsts = word_hashes(data[part[0]:part[-1]], part - part[0], ALNUM_WORDS)
                hit, texts, items = index.find(words, firsts)
                spans: list[list[dict]] = [[] for _ in range(last - first)]
                names: list[list[str]] = [[] for _ in range(last - first)]
                for text in np.unique(texts).tolist():
                    marks = np.concatenate([[0], hit[firsts[text]:firsts[text + 1]], [0]])
                    edges = np.flatnonzero(np.diff(marks)).tolist()
                    spans[text] = [{"start": a, "end": b}
                                   for a, b in zip(edges[::2], edges[1::2])]
                for text, item in zip(texts.tolist(), items.tolist()):
                    if ids[item] is not None:
                        names[text].append(ids[item])
                yield pa.RecordBatch.from_arrays(
                    [*(column[first:last] for column in batch.columns[:-1]),
                     pa.array(np.diff(firsts), pa.int64()), pa.array(spans, span_type),
                     pa.array(names, pa.list_(pa.string()))],
                    names=[*(f.name for f in kept), "n_words", "spans", "items"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(find, f"{schema}, {FOUND}")


def _union_of_spans(spans: pd.Series) -> pd.Series:
    """Spans in order, with those that overlap or touch joined."""
    def union(found: list[dict]) -> list[dict]:
        joined: list[dict] = []
        for start, end in sorted((x["start"], x["end"]) for x in found):
            if joined and start <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], end)
            else:
                joined.append({"start": start, "end": end})
        return joined

    return spans.map(union)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            run: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every run of ``window`` words that a text shares with a benchmark item.

    Words are runs of digits, ASCII letters (A-Z in lower case) and non-ASCII characters. An item
    of fewer words than ``window`` is searched for as a whole. ``documents`` needs doc_id and
    text, ``benchmark`` item_id and text.

    Returns one row per row of ``documents``: doc_id, n_words, spans (found word ranges, numbered
    from 0, end exclusive, disjoint and in order) and items (ids of the items found, as distinct
    strings in order). Null texts have no words; items without words are not searched for. Items
    without an id count for spans, and are left out of items. With an empty benchmark nothing is
    found. Other columns are ignored.
    """
    items = benchmark.where("length(text) > 0") \
        .select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if blocks > 1:
        rows = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    parts = []
    for block in range(blocks):
        found = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = PassageIndex(found.column("text"), window, run)
        parts.append(_find_block(rows, found.column("item_id").to_pylist(), index))
    if blocks == 1:
        found = parts[0]
    else:
        # Equal rows have equal passages, so they are joined over the blocks and repeated again.
        found = reduce(DataFrame.unionAll, parts).groupBy("doc_id", "text_key", "n_words").agg(
            (F.count("*") / blocks).cast("int").alias("copies"),
            F.flatten(F.collect_set("spans")).alias("spans"),
            F.flatten(F.collect_set("items")).alias("items")).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        union = F.pandas_udf(_union_of_spans, "array<struct<start:long,end:long>>")
        found = found.withColumn("spans", union("spans"))
    return found.select("doc_id", "n_words", "spans",
                        F.array_sort(F.array_distinct("items")).alias("items"))

