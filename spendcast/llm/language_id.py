"""Language identification by a small convolutional network over the bytes of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.sampling import sampled_labels, texts_of
from spendcast.llm.word_hashes import LOWER, slices, text_bytes

WINDOW = 128  # bytes, a power of two
WIDTHS = (2, 4)  # bytes read by a filter, even numbers
FILTERS = 16  # of each width
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filters per width as values per (place, byte, filter), then a linear layer over maxima."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def answers(self, windows: np.ndarray) -> list[np.ndarray]:
        """Every filter's answer at every place of each window, per width."""
        found = []
        for table in self.filters:
            count = WINDOW - len(table) + 1
            total = table[0][windows[:, :count]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + count]]
            found.append(total)
        return found

    def pair_tables(self) -> tuple[float, list[np.ndarray]]:
        """The filters as 16-bit whole numbers per pair of bytes, and their scale.

        A filter over four bytes then takes two look-ups instead of four.
        """
        pairs = [(table[k][:, None] + table[k + 1][None, :]).reshape(-1, FILTERS)
                 for table in self.filters for k in range(0, len(table), 2)]
        scale = 8000 / max(float(np.abs(pair).max()) for pair in pairs)
        return scale, [np.round(pair * scale).astype(np.int16) for pair in pairs]

    def chances(self, windows: np.ndarray, tables: tuple[float, list[np.ndarray]],
                step: int = 1024) -> np.ndarray:
        """Probability of each language for each window."""
        scale, pairs = tables
        found = []
        for start in range(0, len(windows), step):
            data = windows[start:start + step].astype(np.intp)
            pair = np.zeros(data.size + max(WIDTHS), dtype=np.intp)
            pair[:data.size] = data.ravel() * 256
            pair[:data.size - 1] += data.ravel()[1:]
            maxima, table = [], iter(pairs)
            for width in WIDTHS:
                total = np.take(next(table), pair[:data.size], axis=0)
                for k in range(2, width, 2):
                    total += np.take(next(table), pair[k:data.size + k], axis=0)
                total = total.reshape(len(data), WINDOW, FILTERS)
                total[:, WINDOW - width + 1:] = 0  # these would read the next window
                left = WINDOW
                while left > 1:
                    left //= 2
                    total = np.maximum(total[:, :left], total[:, left:2 * left])
                maxima.append(np.maximum(total[:, 0], 0))
            found.append(np.concatenate(maxima, axis=1) / scale)
        return _softmax(np.concatenate(found) @ self.weights + self.bias)


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def text_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in windows of fixed length (lower case, the last filled with
    zeros), and the number of the first window of each text, with the end last."""
    counts = -(-np.diff(bounds) // WINDOW)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(firsts[-1] * WINDOW, dtype=np.uint8)
    moved = np.repeat(firsts[:-1] * WINDOW - bounds[:-1], np.diff(bounds))
    windows[np.arange(len(data)) + moved] = LOWER[data]
    return windows.reshape(-1, WINDOW), firsts


def train_network(texts: list[str], labels: list[str], rounds: int = 8, batch: int = 128,
                  windows_per_text: int = 4, seed: int = 7) -> ByteNetwork:
    """Fit a network with Adam on windows spread evenly over each text."""
    languages = sorted(set(labels))
    windows, firsts = text_windows(*text_bytes(pa.array(texts, pa.string())))
    picked = [np.unique(np.linspace(a, b - 1, windows_per_text).astype(int)) if b > a
              else np.zeros(0, int) for a, b in zip(firsts[:-1], firsts[1:])]
    truth = np.repeat([languages.index(x) for x in labels], [len(x) for x in picked])
    inputs = windows[np.concatenate(picked)]
    random = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    network = ByteNetwork(
        languages,
        [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        random.normal(0, 0.1, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32))
    parameters = [*network.filters, network.weights, network.bias]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in parameters]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(inputs))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            found = _gradients(network, inputs[rows], truth[rows])
            step += 1
            for value, slope, (first, second) in zip(parameters, found, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= 0.01 * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return network


def _gradients(network: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy for the filters, the linear weights and the bias."""
    answers = network.answers(windows)
    values = np.maximum(np.concatenate([x.max(axis=1) for x in answers], axis=1), 0)
    error = _softmax(values @ network.weights + network.bias)
    error[np.arange(len(truth)), truth] -= 1
    error /= len(truth)
    back = (error @ network.weights.T) * (values > 0)
    found = []
    for k, table in enumerate(network.filters):
        slope = np.zeros_like(table)
        own = back[:, k * FILTERS:(k + 1) * FILTERS]
        best = answers[k].argmax(axis=1)
        for place in range(len(table)):
            read = np.take_along_axis(windows, best + place, axis=1)
            np.add.at(slope[place], (read, np.arange(FILTERS)[None, :]), own)
        found.append(slope)
    return [*found, values.T @ error, error.sum(axis=0)]


def fit_language_network(documents: DataFrame, rows_per_language: int = 500) -> ByteNetwork | None:
    """Learn from rows with text and lang, ``rows_per_language`` at most for each language.

    Returns None if no row has both.
    """
    labelled = documents.where("doc_id is not null and lang is not null and length(text) > 0")
    sample = texts_of(documents, sampled_labels(labelled, "lang", rows_per_language), "lang")
    sample = [(text, lang) for text, lang in sample if text]
    return train_network([x[0] for x in sample], [x[1] for x in sample]) if sample else None


ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and bool(ASCII_LETTER.search(text) or any(map(str.isalpha, text)))


def identified_language(text: Column, network: ByteNetwork | None) -> Column:
    """The language of a whole text, as a struct of language and score (0 to 1).

    The score is the language's mean probability over all windows of the text. A null text, one
    without letters, and every text when there is no network get ``und`` and 0.
    """
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = network.pair_tables() if network else None
        for texts in batches:
            data, bounds = text_bytes(texts)
            languages, scores = [], []
            for first, last in slices(bounds, 1 << 20):
                part = bounds[first:last + 1]
                windows, firsts = text_windows(data[part[0]:part[-1]], part - part[0])
                sums = np.zeros((len(windows) + 1, len(network.languages) if network else 1))
                if network and len(windows):
                    np.cumsum(network.chances(windows, tables), axis=0, out=sums[1:])
                means = (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(
                    np.diff(firsts), 1)[:, None]
                best = means.argmax(axis=1)
                for k, value in enumerate(texts[first:last].to_pylist()):
                    known = network is not None and has_letter(value)
                    languages.append(network.languages[best[k]] if known else UNKNOWN)
                    scores.append(min(float(means[k, best[k]]), 1.0) if known else 0.0)
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["language", "score"])

    return F.arrow_udf(identify, "language string, score double")(text)
