"""A quality score for documents, from a factorisation machine.

Its inputs are hashed words and a few numbers about the build of the text,
each cut into steps.  Every input has a weight and a short vector; pairs of inputs
interact by the product of their vectors.  The sum over all pairs is half the squared
sum minus the sum of squares, so scoring is linear in the number of inputs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import FOLDED, NOT_SPACE, Spans, lists, word_spans
from .tables import bounded_sample, rows_from, with_columns

WORDS = 1 << 15
#: Steps that each number about a text is cut into.
STEPS = 24
MEASURES = 10
INPUTS = WORDS + STEPS * MEASURES


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def measures(spans: Spans, distinct: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 about each text: shares of kinds of bytes, the length
    of text, words and lines, and the share of words that are ``distinct``."""
    data, texts = spans.data, len(distinct)
    begins = np.zeros(texts, np.int64)
    filled = np.diff(spans.first) > 0
    begins[filled] = spans.starts[spans.first[:-1][filled]]
    ends = np.zeros(texts, np.int64)
    ends[filled] = spans.ends[spans.first[1:][filled] - 1]
    size = np.maximum(ends - begins, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return (upto[ends] - upto[begins]) / size

    code = np.arange(256)
    upper, digit = (code >= 65) & (code <= 90), (code >= 48) & (code <= 57)
    lower = (code >= 97) & (code <= 122)
    common = np.isin(code, [ord(c) for c in ".,;:'\"-"])
    blank = ~NOT_SPACE
    rare = (code < 128) & ~(upper | lower | digit | common | blank)
    words = np.diff(spans.first)
    lines = share(code == 10) * size + 1
    return np.stack([share(upper), share(digit), share(common) * 4, share(rare) * 2, share(code >= 128), np.log1p(size) / 16,
                     size / np.maximum(words, 1) / 24, np.log1p(words / lines) / 8, distinct / np.maximum(words, 1), share(blank) * 2], 1).clip(0, 1)


def inputs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inputs of all texts in a row, their values, and how many each has.
    Words weigh by how often they occur, and have a length of 1 together."""
    spans, texts = word_spans(column, NOT_SPACE), len(column)
    key = spans.owner() * WORDS + (spans.hashes(FOLDED) % np.uint64(WORDS)).astype(np.int64)
    key, counts = np.unique(key, return_counts=True)
    text, value = key // WORDS, np.log1p(counts)
    value /= np.sqrt(np.bincount(text, value**2, texts))[text]
    step = np.minimum((measures(spans, np.bincount(text, minlength=texts)) * STEPS).astype(np.int64), STEPS - 1) + np.arange(MEASURES) * STEPS + WORDS
    owner = np.concatenate([text, np.repeat(np.arange(texts), MEASURES)])
    order = np.argsort(owner, kind="stable")
    return (np.concatenate([key % WORDS, step.reshape(-1)])[order], np.concatenate([value, np.full(step.size, MEASURES**-0.5)])[order],
            np.bincount(text, minlength=texts) + MEASURES)


def machine_score(m: Machine, feature: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each text; and for training the weighted vectors and their sums."""
    weighted = m.vectors[feature] * value[:, None]
    sums = np.add.reduceat(weighted, first)
    pairs = (sums**2 - np.add.reduceat(weighted**2, first)).sum(1) / 2
    return m.bias + np.add.reduceat(m.weights[feature] * value, first) + pairs, weighted, sums


def train(rows: DataFrame, doc_id: str = "doc_id", most: int = 10_000, width: int = 6, epochs: int = 12) -> Machine:
    """Fit the machine on the driver to about ``most`` of the labelled rows
    (``doc_id``, ``text``, ``label`` 0 or 1), by AdaGrad."""
    rows = rows.filter("label is not null").select(doc_id, "text", F.col("label").cast("int").alias("label"))

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        feature, value, sizes = inputs(piece.column(0))
        return [piece.column(1), lists(pa.array(feature, pa.int32()), sizes), lists(pa.array(value, pa.float32()), sizes)]

    table = rows_from(bounded_sample(rows, doc_id, most).select("text", "label"), "label int, feature array<int>, value array<float>", compute).toArrow()
    random = np.random.default_rng(1)
    label = table["label"].to_numpy().astype(float)
    share = (label.sum() + 1) / (len(label) + 2)
    m = Machine(float(np.log(share / (1 - share))), np.zeros(INPUTS), random.normal(0, 0.05, (INPUTS, width)))
    if not len(label):
        return m
    feature, value = (table[c].combine_chunks().flatten().to_numpy() for c in ("feature", "value"))
    sizes = np.array([len(x) for x in table["feature"].combine_chunks()])
    first = np.cumsum(sizes) - sizes
    seen_weights, seen_vectors = np.full(INPUTS, 1e-2), np.full((INPUTS, width), 1e-2)
    for _ in range(epochs):
        for begin in range(0, len(label), 250):
            own = slice(first[begin], first[begin] + sizes[begin:begin + 250].sum())
            f, v, n = feature[own], value[own], sizes[begin:begin + 250]
            odds, weighted, sums = machine_score(m, f, v, np.cumsum(n) - n)
            miss = np.repeat(label[begin:begin + 250] - 1 / (1 + np.exp(-np.clip(odds, -30, 30))), n) * v
            slope = np.bincount(f, miss, INPUTS) - 1e-3 * m.weights
            seen_weights += slope**2
            m.weights[:] += 0.2 * slope / np.sqrt(seen_weights)
            turn = miss[:, None] * (np.repeat(sums, n, 0) - weighted)
            slope = np.stack([np.bincount(f, turn[:, k], INPUTS) for k in range(width)], 1) - 1e-3 * m.vectors
            seen_vectors += slope**2
            m.vectors[:] += 0.05 * slope / np.sqrt(seen_vectors)
    return Machine(m.bias, m.weights.astype(np.float32), m.vectors.astype(np.float32))


def score_quality(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """Add ``quality``: the probability (0 to 1) that a text's label is 1.  A
    null text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    at = docs.columns.index(text)

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        feature, value, sizes = inputs(piece.column(at))
        odds, _, _ = machine_score(sent.value, feature, value, np.cumsum(sizes) - sizes)
        return [pa.array(1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30))))]

    return with_columns(docs, "quality double", compute, text)
