"""Repeated phrases against a search of every period. All texts are made up."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from spendcast.llm.periodic_runs import periodic_runs
from spendcast.llm.phrase_grammar import PhraseGrammar
from spendcast.llm.reports import repeated_phrases


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def repeating_texts(count: int) -> list[str]:
    draw, texts = random.Random(5), []
    for _ in range(count):
        words = [draw.choice("abcd"[:draw.choice([1, 2, 3, 4])]) for _ in range(draw.randrange(70))]
        if len(words) > 5:
            start = draw.randrange(len(words))
            period = 1 + draw.randrange(max(1, (len(words) - start) // 3))
            words = [w if i < start else words[start + (i - start) % period]
                     for i, w in enumerate(words)]
        texts.append(draw.choice([" ", "\t", " \r\n "]).join(words))
    return texts


def test_agreement_equals_comparison_word_by_word():
    draw = np.random.default_rng(2)
    for size, kinds in ((40, 2), (300, 1), (2000, 3), (2000, 500)):
        symbols = draw.integers(0, kinds, size)
        symbols[size // 2:] = symbols[:size - size // 2]  # long agreements as well
        symbols[[0, -1]] = kinds, kinds + 1
        one, other = draw.integers(1, size - 1, (2, 200))
        one, other = one[one != other], other[one != other]
        grammar = PhraseGrammar(symbols)
        for step in (1, -1):
            expected = []
            for a, b in zip(one, other):
                n = 0
                while symbols[a + n * step] == symbols[b + n * step]:
                    n += 1
                expected.append(n)
            assert grammar.agreement(one, other, forward=step == 1).tolist() == expected


def test_report_equals_search_of_every_period(spark):
    texts = repeating_texts(600) + [
        None, "", " \n", "é é é é é é", "É é É é É é", "no repeats here", "x " * 50_000,
        " ".join(f"w{k % 7001}" for k in range(30_000))]
    rows = [(k, text, k, "x") for k, text in enumerate(texts)] + [(0, texts[0], 0, "x"),
                                                                  (None, "a a a a a a", 0, "x")]
    # Columns named like those of the result are ignored.
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    found = repeated_phrases(documents).collect()
    assert len(found) == len(rows)
    assert [x.n_runs for x in found if x.doc_id is None] == [1]
    for x in found:
        text = texts[x.doc_id] if x.doc_id is not None else "a a a a a a"
        words = (text or "").split()
        runs = runs_by_search(words) if len(words) < 1000 else \
            [(0, 1, 50_000)] if words[0] == "x" else [(0, 7001, 30_000)]
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        best = min(((-length, start, period) for start, period, length in runs), default=None)
        assert (x.n_runs, x.runs_sha256, x.collapsed_sha256) == (
            len(runs), hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(left.encode()).hexdigest())
        assert (x.start, x.length, x.period, x.exponent_milli) == (
            (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4)


def test_no_texts_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_phrases(none).count() == 0
    collapsed = none.select(periodic_runs(F.col("text")).alias("x")).select("x.collapsed")
    assert collapsed.count() == 0
