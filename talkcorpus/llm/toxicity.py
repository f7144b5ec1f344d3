"""Toxic spans and documents.

A linear-chain conditional random field tags each word as toxic or not, from the
word and its beginnings.  Forward-backward marginals give each word's
probability; together they give the document's score, and words above a half
are the offending spans.

Labels say only which documents are toxic.  Words of toxic documents count as
labelled toxic if they hold a cue: a word or beginning that labelled documents
have almost only where they are toxic.  Of the cues of a document only those count that
about the most toxic documents share; rare words are pure by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import ALNUM, FOLDED, lists, span_hashes, text_bytes, word_spans
from .tables import bounded_sample, light_batches, pieces, rows_from, with_columns

#: Bytes of the beginnings that are features of a word, beside the word itself.
BEGINNINGS = (4, 5, 6, 7, 8)
BUCKETS = 1 << 20
#: Labelled rows that the field is fitted to, and those that cues are counted over.
FITTED_ROWS, COUNTED_ROWS = 8_000, 40_000
#: Words of a run; all runs are worked on at once.
CHAIN = 64


class Field(NamedTuple):
    """Feature weights, tag-to-tag weights (from, to), and the weights that turn a
    document's marginals into its score."""

    weights: np.ndarray
    steps: np.ndarray
    document: np.ndarray


def word_features(column: pa.Array):
    """The words of each text, and the feature numbers of each word."""
    spans = word_spans(column, ALNUM)
    ends = [np.minimum(spans.starts + n, spans.ends) for n in BEGINNINGS]
    hashed = span_hashes(spans.data, spans.starts, spans.ends, *ends, values=FOLDED)
    kinds = np.arange(len(hashed), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return spans, ((np.stack(hashed, 1) + kinds) % np.uint64(BUCKETS)).astype(np.int64)


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Cuts the words of each text into runs of CHAIN: run and place of each word."""
    counts = np.diff(first)
    runs = -(-counts // CHAIN)
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(np.cumsum(runs) - runs, counts) + place // CHAIN, place % CHAIN, int(runs.sum())


def messages(emit: np.ndarray, there: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each run say about its first and last
    word: the forward and backward messages over the cuts within a text."""
    through = np.eye(2) * emit[0][:, None, :]
    for t in range(1, CHAIN):
        x = (through @ step) * emit[t][:, None, :]
        through = np.where(there[t][:, None, None], x / x.sum((1, 2), keepdims=True), through)
    counts = -(-np.diff(first) // CHAIN)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    before, after = np.ones((2, len(number), 2))
    # The runs of one number, over all texts.
    order = np.argsort(number, kind="stable")
    groups = np.split(order, np.cumsum(np.bincount(number))[:-1])[1:]
    for own in groups:
        x = (before[own - 1][:, None, :] @ through[own - 1])[:, 0] @ step
        before[own] = x / x.sum(1, keepdims=True)
    for own in reversed(groups):
        x = (through[own] @ after[own][:, :, None])[:, :, 0] @ step.T
        after[own - 1] = x / x.sum(1, keepdims=True)
    return before, after


def marginals(scores: np.ndarray, steps: np.ndarray, run: np.ndarray, place: np.ndarray, runs: int, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each word to be toxic, by the forward-backward
    algorithm over all runs at once, and the expected tag-to-tag counts within runs.
    With ``first``, the runs of a text are one chain; else each is its own."""
    odds = np.zeros((CHAIN, runs))
    there = np.zeros((CHAIN, runs), bool)
    odds[place, run], there[place, run] = np.clip(scores, -30, 30), True
    emit = np.stack([np.ones_like(odds), np.exp(odds)], 2)
    step = np.exp(steps)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0]
    if first is not None:
        before, behind[-1] = messages(emit, there, step, first)
        ahead[0] *= before
    ahead[0] /= ahead[0].sum(1, keepdims=True)
    for t in range(1, CHAIN):
        x = (ahead[t - 1] @ step) * emit[t]
        ahead[t] = x / x.sum(1, keepdims=True)
    for t in range(CHAIN - 2, -1, -1):
        x = (behind[t + 1] * emit[t + 1]) @ step.T
        # Places after a run's last word say nothing about it.
        behind[t] = np.where(there[t + 1][:, None], x / x.sum(1, keepdims=True), 1)
    both = ahead * behind
    pairs = ahead[:-1, :, :, None] * step * (emit[1:] * behind[1:])[:, :, None, :]
    pairs = (pairs / pairs.sum((2, 3), keepdims=True))[there[1:]].sum(0)
    return (both[..., 1] / both.sum(2))[place, run], pairs


def probabilities(weights: np.ndarray, steps: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability of each word of whole texts to be toxic."""
    run, place, runs = chains(first)
    return marginals(weights[features].sum(1), steps, run, place, runs, first)[0] if runs else np.zeros(0)


def summary(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score is made of: a constant, its most toxic word's
    probability, and the expected number of toxic words in offending spans.  The
    small probabilities of all other words would add up in long texts."""
    highest = np.zeros(len(first) - 1)
    np.maximum.at(highest, np.repeat(np.arange(len(highest)), np.diff(first)), toxic)
    upto = np.concatenate([[0], np.cumsum(np.where(toxic > 0.5, toxic, 0))])
    return np.stack([np.ones(len(highest)), highest, np.log1p(upto[first[1:]] - upto[first[:-1]])], 1)


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def find_cues(sample: DataFrame, min_documents: int = 4, purity: float = 0.9) -> np.ndarray:
    """For each feature, the toxic documents of (text, label) that have it, if
    almost no others do; else 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Added up over the whole task, so that each feature is sent once.
        toxic, documents = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for piece in pieces(batch, 0):
                spans, features = word_features(piece.column(0))
                pairs = np.unique(np.repeat(spans.owner(), features.shape[1]) * BUCKETS + features.reshape(-1))
                label = piece.column(1).to_numpy(zero_copy_only=False)[pairs // BUCKETS]
                documents += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
                toxic += np.bincount(pairs[label == 1] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, toxic[used], documents[used])], ["feature", "toxic", "documents"])

    counts = light_batches(sample.select("text", "label")).mapInArrow(count, "feature long, toxic long, documents long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    found = counts.filter((F.col("toxic") >= min_documents) & (F.col("toxic") >= purity * F.col("documents")))
    found = found.select("feature", "toxic").toPandas()
    cues = np.zeros(BUCKETS, np.int32)
    cues[found["feature"].to_numpy(np.int64)] = found["toxic"]
    return cues


def train(rows: DataFrame, doc_id: str = "doc_id", most: int = FITTED_ROWS, counted: int = COUNTED_ROWS, epochs: int = 12) -> Field:
    """Fit the field to labelled rows (``doc_id``, ``text``, ``label`` 0 or 1).

    Cues are counted over about ``counted`` rows, and the field is
    fitted on the driver to about ``most`` of them: their texts are cut into
    runs, and of each document the runs with a cue and one from anywhere are used.
    The weights of the document's score are fitted to the whole texts of these rows.
    """
    rows = rows.filter("label is not null and text is not null").select(doc_id, "text", F.col("label").cast("int").alias("label"))
    cues = find_cues(bounded_sample(rows, doc_id, counted))

    def features_of(piece: pa.RecordBatch) -> list[pa.Array]:
        spans, features = word_features(piece.column(0))
        label = piece.column(1).to_numpy(zero_copy_only=False)
        cue, owner = cues[features].max(1), spans.owner()
        strongest = np.zeros(len(label), np.int32)
        np.maximum.at(strongest, owner, cue)
        cue = (cue > 0) & (2 * cue >= strongest[owner])
        tag = cue & (label[owner] == 1)
        run, _, runs = chains(spans.first)
        wanted = np.bincount(run, cue, runs) > 0
        filled = np.flatnonzero(np.diff(spans.first))
        begins = run[spans.first[filled]]
        place = np.bincount(owner, features[:, 0], len(label)).astype(np.int64)[filled] % np.diff(begins, append=runs)
        wanted[begins + place] = True
        keep = wanted[run]
        sizes = np.bincount(spans.owner()[keep], minlength=len(label))
        return [piece.column(1), lists(pa.array(features[keep].reshape(-1).astype(np.int32)), sizes * features.shape[1]), lists(pa.array(tag[keep].astype(np.int8)), sizes)]

    sample = bounded_sample(rows, doc_id, most).select("text", "label")
    table = rows_from(sample, "label int, features array<int>, tags array<tinyint>", features_of).toArrow()
    label = table["label"].to_numpy()
    tags, wide = table["tags"].combine_chunks(), table["features"].combine_chunks()
    tag = tags.flatten().to_numpy().astype(float)
    features = wide.flatten().to_numpy().reshape(-1, 1 + len(BEGINNINGS))
    first = np.concatenate([[0], np.cumsum([len(x) for x in tags])]).astype(np.int64)
    weights, steps = np.zeros(BUCKETS), np.zeros((2, 2))
    weights_seen, steps_seen, bias_seen, bias = np.full(BUCKETS, 1e-3), np.full((2, 2), 1e-3), 1e-3, -2.0
    if not len(label) or not label.any() or label.all():
        return Field(weights, steps, np.array([-3.0 if not label.any() else 3.0, 0, 0]))
    size = 200
    for _ in range(epochs):
        for d in range(0, len(label), size):
            own = first[d:d + size + 1] if d + size < len(first) else first[d:]
            x, y = features[own[0]:own[-1]], tag[own[0]:own[-1]]
            if not len(y):
                continue
            run, place, runs = chains(own - own[0])
            p, expected = marginals(weights[x].sum(1) + bias, steps, run, place, runs)
            follow = (place[1:] > 0)
            seen = np.bincount((2 * y[:-1] + y[1:])[follow].astype(int), minlength=4).reshape(2, 2)
            slope = np.bincount(x.reshape(-1), np.repeat(y - p, x.shape[1]), BUCKETS) - 1e-4 * weights
            weights_seen += slope**2
            weights += 0.3 * slope / np.sqrt(weights_seen)
            turn = seen - expected
            steps_seen += turn**2
            steps += 0.1 * turn / np.sqrt(steps_seen)
            bias_seen += (y - p).sum()**2
            bias += 0.1 * (y - p).sum() / np.sqrt(bias_seen)
    weights += bias / (1 + len(BEGINNINGS))
    sent = sample.sparkSession.sparkContext.broadcast((weights.astype(np.float32), steps))

    def summaries(piece: pa.RecordBatch) -> list[pa.Array]:
        spans, features = word_features(piece.column(0))
        found = summary(probabilities(*sent.value, features, spans.first), spans.first)
        return [piece.column(1), pa.array(found[:, 1]), pa.array(found[:, 2])]

    whole = rows_from(sample, "label int, highest double, amount double", summaries).toArrow()
    x = np.stack([np.ones(len(whole)), whole["highest"].to_numpy(), whole["amount"].to_numpy()], 1)
    return Field(*sent.value, logistic(x, whole["label"].to_numpy().astype(float)))


def score_toxicity(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans``: the byte offsets (UTF-8) of
    words that are more likely toxic than not, neighbours in one span.  A null
    text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(field)
    at = docs.columns.index(text)

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        weights, steps, document = sent.value
        spans, features = word_features(piece.column(at))
        p = probabilities(weights, steps, features, spans.first)
        score = 1 / (1 + np.exp(-np.clip(summary(p, spans.first) @ document, -30, 30)))
        hit, owner = np.flatnonzero(p > 0.5), spans.owner()
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)
        begins, ends = hit[new], np.append(hit[:-1][new[1:]], hit[-1:])
        texts = owner[begins]
        _, offsets = text_bytes(piece.column(at))
        places = pa.StructArray.from_arrays([pa.array(spans.starts[begins] - offsets[texts], pa.int32()), pa.array(spans.ends[ends] - offsets[texts], pa.int32())], ["start", "end"])
        return [pa.array(score), lists(places, np.bincount(texts, minlength=len(score)))]

    return with_columns(docs, "toxicity double, toxic_spans array<struct<start: int, end: int>>", compute, text)
