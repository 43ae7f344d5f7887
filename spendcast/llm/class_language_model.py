"""How likely a text is under a language model of word classes, learned from a whole corpus.

A text is words and an end. Each token's probability is that of its class after the class before it,
times that of the word within its class (Brown et al., "Class-based n-gram models of natural
language", 1992). Exchange clustering puts each frequent word into the class that makes the corpus
most likely; all other words have the class of their last letter. Counts are over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.storage import written
from spendcast.llm.word_hashes import (
    LOWER,
    SPACED_WORDS,
    slices,
    text_bytes,
    word_hashes,
    word_places,
)

# Most frequent words that classes are learned for, and the number of those classes.
CLUSTERED, CLASSES = 4096, 64
# Most frequent words whose counts every task holds (16 bytes each). Others are looked up in a join.
LISTED = 1 << 18
# Rounds of exchanges, and the gain in likelihood (as a share) below which they end.
ROUNDS, LEAST_GAIN = 6, 1e-3
# Parts of the vocabulary. In each turn of a round, every fourth part exchanges its words.
BLOCKS, TURNS = 32, 4
# Weight of a class's own frequency against what was seen after another class.
SMOOTHING = 50.0

# Class of a word by its last byte: a letter, a digit, another ASCII sign, or the rest by two bits.
ENDINGS = np.full(256, 27)
ENDINGS[97:123], ENDINGS[48:58], ENDINGS[128:] = np.arange(26), 26, 28 + np.arange(128) % 4
TEXT_END = 32  # the class of a text's end, which also stands before its first word
END_WORD = np.uint64(0)


def text_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and class by ending of every token, and the number of tokens of each text."""
    words, firsts = word_hashes(data, bounds, SPACED_WORDS)
    lowered = LOWER[data]
    endings = ENDINGS[lowered[word_places(lowered, bounds, SPACED_WORDS)[1] - 1]] \
        if len(words) else np.zeros(0, dtype=np.int64)
    return (np.insert(words, firsts[1:], END_WORD), np.insert(endings, firsts[1:], TEXT_END),
            np.diff(firsts) + 1)


def _token_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    data, bounds = text_bytes(texts)
    for low, high in slices(bounds):
        part = bounds[low:high + 1]
        yield text_tokens(data[part[0]:part[-1]], part - part[0])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, found = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(found, counts, len(distinct)).astype(np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return _summed(*map(np.concatenate, zip(*parts))) if len(parts) > 1 else parts[0]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of every distinct token of the texts: hash, class by ending and count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, endings, _ in _token_slices(batch.column(0)):
                distinct, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(endings[first].astype(np.int32)),
                     pa.array(n)], ["word", "ending", "n"])

    return texts.select("text").mapInArrow(count, "word long, ending int, n long") \
        .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class WordList:
    """Numbers for words, looked up by hash."""

    hashes: np.ndarray  # in order
    numbers: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> WordList:
        order = np.argsort(hashes)
        return cls(hashes[order], order)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place in the list that each word was given with, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)


def _neighbours(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(block, pairs): how often each unit stands before another, by blocks of units.

    Units are the ``frequent`` words, then the classes by ending. Each pair is with the block of
    either unit. What a block holds depends on the number of units, not on the corpus.
    """
    units, listed = len(frequent) + TEXT_END + 1, WordList.of(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words, endings, _ in _token_slices(batch.column(0)):
                found = listed.find(words)
                found = np.where(found < 0, len(frequent) + endings, found)
                # The end of a text stands before the next one; for the first one, take the last.
                parts.append(np.unique(np.roll(found, 1) * units + found, return_counts=True))
            if parts:
                pairs, n = _merged(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((x).astype(np.int32)) for x in (pairs // units, pairs % units)]
                    + [pa.array(n)], ["before", "after", "n"])

    pairs = texts.select("text").mapInArrow(count, "before int, after int, n long") \
        .groupBy("before", "after").agg(F.sum("n").alias("n"))
    blocks = F.array_distinct(F.array(F.col("before") % BLOCKS, F.col("after") % BLOCKS))
    return written(pairs.withColumn("block", F.explode(blocks)).groupBy("block")
                   .agg(F.collect_list(F.struct("before", "after", "n")).alias("pairs")), "pairs")


def _block_pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for k, block in enumerate(batch.column(0).to_pylist()):
        pairs = batch.column(1).slice(k, 1).flatten()
        yield block, *(x.to_numpy(zero_copy_only=False).astype(np.int64) for x in pairs.flatten())


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(follows: np.ndarray) -> float:
    """The part of the corpus's log likelihood that depends on how words are put into classes."""
    return float(_xlogx(follows).sum() - _xlogx(follows.sum(0)).sum() - _xlogx(follows.sum(1)).sum())


def _class_pairs(blocks: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    """How often each class stands before another."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, before, after, n in _block_pairs(batch):
                own = before % BLOCKS == block
                keys = classes[before[own]] * count + classes[after[own]]
                cells, n = _summed(keys, n[own])
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    found = blocks.mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table, follows = found.toArrow(), np.zeros(count * count)
    follows[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    return follows.reshape(count, count)


def best_class(follows: np.ndarray, before: np.ndarray, after: np.ndarray, itself: float,
               choices: int) -> int:
    """The class that a word, which is in none, makes most likely.

    ``before`` and ``after`` count the classes next to it, ``itself`` how often it follows itself.
    """
    own, gain = follows[:choices], np.zeros(choices)
    near = np.flatnonzero(after)
    gain += (_xlogx(own[:, near] + after[near]) - _xlogx(own[:, near])).sum(1)
    near = np.flatnonzero(before)
    into = follows[near, :choices]
    gain += (_xlogx(into + before[near, None]) - _xlogx(into)).sum(0)
    # Where the word's own class is its neighbour, both counts are in one cell.
    cell, one, other = np.diagonal(follows)[:choices], before[:choices], after[:choices]
    gain += _xlogx(cell + one + other + itself) + _xlogx(cell) - _xlogx(cell + one) \
        - _xlogx(cell + other)
    # The neighbours count for their own classes whichever class the word gets.
    for total, more in (((follows.sum(1) + before)[:choices], after.sum() + itself),
                        ((follows.sum(0) + after)[:choices], before.sum() + itself)):
        gain -= _xlogx(total + more) - _xlogx(total)
    return int(np.argmax(gain))


def _exchanged(blocks: DataFrame, classes: np.ndarray, follows: np.ndarray, words: int,
               choices: int, turn: int) -> np.ndarray:
    """Classes after one turn in which some of the blocks move their words, one after another."""
    count = len(follows)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, before, after, n in _block_pairs(batch):
                if block % TURNS != turn % TURNS:
                    continue
                local, table, moved = classes.copy(), follows.copy(), []
                forward, backward = np.argsort(before, kind="stable"), np.argsort(after, kind="stable")
                for word in range(block, words, BLOCKS):
                    sides = []
                    for order, own, other in ((backward, after, before), (forward, before, after)):
                        low, high = np.searchsorted(own, [word, word + 1], sorter=order)
                        rows = order[low:high]
                        alone = other[rows] == word
                        itself = float(n[rows[alone]].sum())
                        sides.append(np.bincount(local[other[rows[~alone]]], n[rows[~alone]], count))
                    old = local[word]
                    for sign in (-1, 1):
                        table[:, local[word]] += sign * sides[0]
                        table[local[word]] += sign * sides[1]
                        table[local[word], local[word]] += sign * itself
                        if sign < 0:
                            local[word] = best_class(table, *sides, itself, choices)
                    if local[word] != old:
                        moved.append((word, int(local[word])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in moved], pa.int64()) for k in range(2)],
                    ["word", "class"])

    table = blocks.mapInArrow(move, "word long, class long").toArrow()
    classes = classes.copy()
    classes[table.column("word").to_numpy()] = table.column("class").to_numpy()
    return classes


def word_classes(texts: DataFrame, frequent: np.ndarray, choices: int = CLASSES,
                 rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit (see ``_neighbours``), and how often each class precedes another.

    Rounds end when the likelihood hardly rises; the best classes found are returned.
    """
    blocks = _neighbours(texts, frequent)
    classes = np.concatenate([np.arange(len(frequent)) % choices,
                              choices + np.arange(TEXT_END + 1)])
    count, best, values = choices + TEXT_END + 1, None, []
    for turn in range(TURNS * rounds + 1):
        follows = _class_pairs(blocks, classes, count)
        values.append(likelihood(follows))
        if best is None or values[-1] > best[0]:
            best = values[-1], classes, follows
        if turn == TURNS * rounds or not len(frequent) or turn >= TURNS \
                and best[0] - max(values[:-TURNS]) < LEAST_GAIN * abs(best[0]):
            break
        classes = _exchanged(blocks, classes, follows, len(frequent), choices, turn)
    return best[1:]


@dataclass
class ClassModel:
    """A fitted model. ``vocabulary`` is the stored table of all token counts."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    listed: WordList
    counts: np.ndarray  # of the listed words, with the text's end last
    classes: np.ndarray  # learned classes of the most frequent ones, which come first
    follows: np.ndarray  # log10 probability of a class (column) after another
    members: np.ndarray  # log10 of what the word counts of each class are divided by


def fit_class_model(texts: DataFrame, clustered: int = CLUSTERED, classes: int = CLASSES,
                    listed: int = LISTED, rounds: int = ROUNDS) -> ClassModel:
    """Learn a model from every text of ``texts``. Null is an empty text.

    ``clustered`` and ``listed`` bound what tasks and the driver hold, not what is counted.
    """
    vocabulary = written(word_counts(texts), "vocabulary")
    end = F.col("word") == int(END_WORD)
    tokens, distinct, ends = (x or 0 for x in vocabulary.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(end, F.col("n")))).first())
    top = vocabulary.where(~end).orderBy(F.col("n").desc(), "word").limit(listed).toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    counts = top.column("n").to_numpy()
    frequent = min(clustered, len(hashes))
    units, pairs = word_classes(texts, hashes[:frequent], classes, rounds)

    # Words outside the learned classes, by ending: how many tokens and how many different words.
    others = vocabulary.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    size, kinds = np.zeros(len(pairs)), np.zeros(len(pairs))
    for ending, n, different in others:
        size[classes + ending], kinds[classes + ending] = n, different
    endings = top.column("ending").to_numpy()[:frequent]
    np.add.at(size, classes + endings, -counts[:frequent])
    np.add.at(kinds, classes + endings, -1)
    np.add.at(size, units[:frequent], counts[:frequent])
    # An unknown word counts as one more word of its class.
    members = np.log10(np.maximum(size + np.where(np.arange(len(size)) < classes, 0, kinds + 1), 1))
    share = (size + 1) / (size + 1).sum()
    follows = np.log10((pairs + SMOOTHING * share) / (pairs.sum(1, keepdims=True) + SMOOTHING))
    return ClassModel(vocabulary, tokens, distinct, WordList.of(np.append(hashes, END_WORD)),
                      np.append(counts, ends), units[:frequent], follows, members)


def class_model_scores(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text) with a fitted model.

    Returns one row per row: doc_id, n_tokens (words and the text's end), n_known (those that occur
    in the corpus of the model), base_score (log10 probability by the smoothed frequencies of single
    tokens), score (by the class model) and perplexity (of a token, by the class model). A null text
    is empty and has one token. Repeated rows are kept; other columns are ignored.
    """
    listed, counts, classes = model.listed, model.counts, model.classes
    follows, members = model.follows, model.members
    learned = len(follows) - TEXT_END - 1  # classes; those by ending follow
    total = np.log10(model.tokens + model.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words, endings, sizes in _token_slices(batch.column(1)):
                found = listed.find(words)
                n = np.where(found < 0, 0, counts[found])
                kind, frequent = learned + endings, (found >= 0) & (found < len(classes))
                kind[frequent] = classes[found[frequent]]
                # A slice ends with the end of a text, which also stands before its first word.
                likely = follows[np.roll(kind, 1), kind] + np.log10(n + ~frequent) - members[kind]
                first, rare = np.cumsum(sizes) - sizes, np.flatnonzero(found < 0)
                bounds = np.searchsorted(rare, np.append(first, len(words)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(sizes)), pa.array(sizes),
                    pa.array(np.add.reduceat((n > 0).astype(np.int64), first)),
                    pa.array(np.add.reduceat(np.log10(n + 1) - total, first)),
                    pa.array(np.add.reduceat(likely, first)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                             pa.array(words[rare].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
                done += len(sizes)

    rows = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, "
               "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    # Words not listed are less frequent than all listed ones, so none of them is a hot key.
    known = rows.select("row", F.explode("rare").alias("word")) \
        .join(model.vocabulary.select("word", "n"), "word").groupBy("row") \
        .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return rows.drop("rare").join(known, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score")) \
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
