"""Language identification with error-correcting output codes.

Each language has a codeword.  For every bit, a binary classifier over hashed
byte triples tells the languages with a 1 from those with a 0.  A text gets the
language whose codeword fits the classifiers' answers best; each answer's loss
counts by how reliable its classifier is, so some wrong bits are corrected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import FOLDED, text_bytes
from .tables import bounded_sample, rows_from, with_columns

TRIPLES = 1 << 14
#: Bytes whose answers are summed up at a time.
BLOCK = 1 << 16


class Codes(NamedTuple):
    """Languages, their codewords (-1 or 1), the classifiers' weights for each
    triple, and how much each counts."""

    langs: list[str]
    words: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of the three bytes at each place of all texts, A-Z in lower
    case, and where each text begins.  The last places of a text look past its end
    at line feeds."""
    data, offsets = text_bytes(column)
    code = np.concatenate([FOLDED[data], FOLDED[[10, 10]]]).astype(np.uint32)
    # The text's end is seen as two line feeds, not as the next text.
    second, third = code[1:-1].copy(), code[2:].copy()
    ends = offsets[1:][np.diff(offsets) > 0]
    second[ends - 1] = third[ends - 1] = 11
    third[np.maximum(ends - 2, 0)] = 11
    return ((code[:-2] * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77) + third * np.uint32(0xC2B2AE3D)) >> np.uint32(18)).astype(np.int64), offsets


def codewords(langs: int, bits: int, tries: int = 300) -> np.ndarray:
    """Codewords of -1 and 1 that are far apart: the best of some random sets.
    Every bit tells some languages apart."""
    random, best, far = np.random.default_rng(5), None, -1
    for _ in range(tries):
        words = random.integers(0, 2, (langs, bits)) * 2 - 1
        one = np.abs(words.sum(0)) == langs
        words[random.integers(langs), one] *= -1
        apart = min(((a != b).sum() for i, a in enumerate(words) for b in words[:i]), default=0)
        if apart > far:
            best, far = words, apart
    return best


def train(rows: DataFrame, doc_id: str = "doc_id", most: int = 20_000, bits: int = 15) -> Codes:
    """Learn from about ``most`` of the rows (``doc_id``, ``text``, ``lang``) that
    have a text and a language.  Triples are counted in Spark; only counts
    for each language come to the driver."""
    rows = rows.filter("lang is not null and text is not null").select(doc_id, "text", "lang")

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        triple, offsets = triples(piece.column(0))
        lang = piece.column(1).dictionary_encode()
        key, counts = np.unique(np.repeat(lang.indices.to_numpy(), np.diff(offsets)) * np.int64(TRIPLES) + triple, return_counts=True)
        return [lang.dictionary.take(pa.array(key // TRIPLES)), pa.array(key % TRIPLES), pa.array(counts)]

    counted = rows_from(bounded_sample(rows, doc_id, most).select("text", "lang"), "lang string, triple long, n long", compute).groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counted["lang"].unique())
    if not langs:
        return Codes(["und"], np.ones((1, bits)), np.zeros((TRIPLES, bits), np.float32), np.ones(bits))
    counts = np.zeros((len(langs), TRIPLES))
    counts[np.searchsorted(langs, counted["lang"]), counted["triple"]] = counted["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    if len(langs) == 1:
        return Codes(langs, np.ones((1, bits)), np.zeros((TRIPLES, bits), np.float32), np.ones(bits))
    words = codewords(len(langs), max(bits, 4 * int(np.ceil(np.log2(len(langs))))))
    ones = np.stack([np.log(shares[w > 0].mean(0)) - np.log(shares[w < 0].mean(0)) for w in words.T], 1)
    # A classifier is trusted by how clearly an average text of its hardest language gets its bit.
    trust = np.maximum((shares @ ones * words).min(0), 0.01)
    return Codes(langs, words, ones.astype(np.float32), trust / trust.mean())


def identify(docs: DataFrame, codes: Codes, unsure: float = 0.8, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_unsure``: whether the
    score is below ``unsure``, so that another codeword is nearly as close.
    A text that is null or has no letter is ``und``, with a score of 0."""
    sent = docs.sparkSession.sparkContext.broadcast(codes)
    at = docs.columns.index(text)

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        langs, words, weights, trust = sent.value
        triple, offsets = triples(piece.column(at))
        answers = np.zeros((len(piece), weights.shape[1]))
        for begin in range(0, len(triple), BLOCK):
            end = min(begin + BLOCK, len(triple))
            first, last = np.searchsorted(offsets, [begin, end - 1], side="right") - 1
            texts = np.arange(first, last + 1)
            texts = texts[offsets[texts] < offsets[texts + 1]]
            answers[texts] += np.add.reduceat(weights[triple[begin:end]], np.maximum(offsets[texts] - begin, 0))
        # Neighbouring triples say much the same: long texts are not surer without end.
        answers /= np.sqrt(np.maximum(np.diff(offsets), 1))[:, None]
        loss = (np.logaddexp(0, -answers[:, None, :] * words) * trust).sum(2)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        best = loss.argmin(1)
        return [pa.array([langs[i] for i in best], pa.string()), pa.array(1 / chance.sum(1))]

    out = with_columns(docs, "lang_pred string, lang_score double", compute, text)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = out.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise("und")).withColumn("lang_score", F.when(letters, F.col("lang_score")).otherwise(0.0))
    return out.withColumn("lang_unsure", F.col("lang_score") < unsure)
