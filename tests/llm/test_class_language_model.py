"""The class-based language model on made-up sentences, and its counts against plain Python."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spendcast.llm.class_language_model import (
    best_class,
    class_model_scores,
    fit_class_model,
    likelihood,
)
from spendcast.llm.reports import document_likelihoods

SENTENCE = [["the", "a", "one"], ["dog", "cat", "bird", "man"], ["sees", "hears", "likes"],
            ["red", "old", "new", "big"], ["houses", "trees", "cars"]]


def sentences(count: int, seed: int) -> list[str]:
    """Texts whose words follow one another by kind, which single words do not show."""
    draw = random.Random(seed)
    return [" ".join(draw.choice(kind) for kind in SENTENCE * draw.randrange(1, 5))
            for _ in range(count)]


def test_report_counts_every_token(spark, tmp_dir):
    texts = sentences(150, 1) + [None, "", " \n", "É é", "The THE the", "new1 new2 " * 40, "x " * 30_000]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(3, texts[3], "x"), (None, "the", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, score string") \
        .write.parquet(f"{tmp_dir}/documents.parquet")

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]

    def held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(t for doc_id, text, _ in rows if not held_out(doc_id) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    found = document_likelihoods(spark, tmp_dir).collect()
    assert Counter(x.doc_id for x in found) == Counter(x[0] for x in rows)
    for x in found:
        own = tokens(texts[x.doc_id] if x.doc_id is not None else "the")
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (x.held_out, x.n_tokens, x.n_known, x.train_tokens) == (
            held_out(x.doc_id), len(own), sum(counts[t] > 0 for t in own), total)
        assert x.base_score == pytest.approx(base) and x.score < 0
        assert x.perplexity == pytest.approx(10 ** (-x.score / len(own)))


def test_model_learns_which_words_are_alike(spark):
    def table(texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    model = fit_class_model(table(sentences(400, 1)), classes=5)
    assert np.allclose((10 ** model.follows).sum(axis=1), 1)
    number = dict(zip(model.listed.hashes.tolist(), model.listed.numbers.tolist()))
    assert len(number) == 1 + sum(map(len, SENTENCE))
    fresh = class_model_scores(table(sentences(50, 2)), model).collect()
    assert all(x.score > x.base_score / 2 for x in fresh)  # knows what comes next
    # All words looked up by a join give the same counts as words known to every task.
    few = fit_class_model(table(sentences(400, 1)), clustered=3, classes=2, listed=3)
    again = {x.doc_id: x for x in class_model_scores(table(sentences(50, 2)), few).collect()}
    for x in fresh:
        assert (x.n_known, x.n_tokens) == (again[x.doc_id].n_known, again[x.doc_id].n_tokens)
        assert x.base_score == pytest.approx(again[x.doc_id].base_score)


def test_best_class_equals_trying_all():
    draw = np.random.default_rng(3)
    for _ in range(50):
        follows = draw.integers(0, 30, (7, 7)).astype(float)
        before, after, itself = draw.integers(0, 4, 7), draw.integers(0, 4, 7), float(draw.integers(3))
        values = []
        for choice in range(5):
            table = follows.copy()
            table[:, choice] += before
            table[choice] += after
            table[choice, choice] += itself
            values.append(likelihood(table))
        assert values[best_class(follows, before, after, itself, 5)] == pytest.approx(max(values))


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_class_model(none)
    assert class_model_scores(none, model).count() == 0
    x = class_model_scores(spark.createDataFrame([(1, "a b")], none.schema), model).first()
    assert (x.n_tokens, x.n_known, x.base_score) == (3, 0, 0.0)
