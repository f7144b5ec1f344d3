"""Removal of passages that an earlier document already has.

Each run of ``window`` words has a Rabin-Karp hash, and Spark finds the first
document of each hash.  Shuffling all of these windows would move twice the
corpus, so a coarser count comes first: every window has an anchor, the smallest
hash among the short word runs inside it.  Equal windows have equal anchors, and
neighbours mostly share theirs, so there are far fewer anchors than
windows.  Only windows whose anchor occurs in two documents can be repeated, and
only these are counted.  Windows that overlap merge into maximal intervals to
remove.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import NOT_SPACE, U64, lists, mix, windows, word_spans
from .tables import free_name, rows_from, stored, with_columns

#: Words in the runs that anchors are chosen from, for long windows.
ANCHOR_WORDS = 20
NO_ID = -(1 << 63)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_windows(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``window`` words: its hash, its anchor, its text and
    its first word in that text."""
    spans = word_spans(column, NOT_SPACE)
    words, owner = spans.hashes(), spans.owner()
    hashes, starts = windows(words, spans.first, window)
    if not len(starts):
        return hashes, hashes, starts, starts
    run = min(ANCHOR_WORDS, window)
    runs, places = windows(words, spans.first, run)
    at = np.full(len(words), np.iinfo(U64).max, U64)
    at[places] = runs
    anchors = sliding_min(at, window - run + 1)[starts]
    return hashes, anchors, owner[starts], starts - spans.first[owner[starts]]


def merged(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals that windows beginning at ``starts`` cover."""
    starts = np.unique(starts)
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > starts[:-1] + window
    return starts[new], np.append(starts[:-1][new[1:]], starts[-1:]) + window


def drop_repeated_passages(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take words out of each text that stand in a passage of ``window`` words
    which also occurs in a document with a smaller id.

    Words are what white space separates, unchanged.  Adds ``n_words``,
    ``removed`` (the intervals of word numbers taken out, end exclusive),
    ``n_removed`` and ``kept_text``: the other words, joined by single spaces.
    Passages are judged on the texts as they come.  A null text has no words; a
    null id counts as smaller than all others; rows of one id never remove each
    other's words.
    """
    key, copy, gone = (free_name(docs.columns, n) for n in ("row_id", "row_text", "gone"))
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def anchors_of(piece: pa.RecordBatch) -> list[pa.Array]:
        _, anchors, owner, _ = anchored_windows(piece.column(1), window)
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
        return [pa.array(anchors[new].view(np.int64)), piece.column(0).take(pa.array(owner[new]))]

    anchors = rows_from(texts, "anchor long, id long", anchors_of)
    repeated = anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("anchor")
    shared = anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    def windows_of(piece: pa.RecordBatch) -> list[pa.Array]:
        hashes, anchors, owner, starts = anchored_windows(piece.column(1), window)
        held = piece.column(2)
        ids = np.repeat(np.arange(len(held)), np.diff(held.offsets))
        # Compared within each document: the text's number goes into the anchor.
        with np.errstate(over="ignore"):
            own = held.flatten().to_numpy().view(U64) + mix(ids.astype(U64))
            may = np.isin(anchors + mix(owner.astype(U64)), own)
        return [pa.array(hashes[may].view(np.int64)), piece.column(0).take(pa.array(owner[may])),
                piece.column(3).take(pa.array(owner[may])), pa.array(starts[may].astype(np.int32))]

    found = stored(rows_from(texts.join(shared, "id").select("id", "text", "anchors", F.xxhash64("text").alias("copy")),
                             "window long, id long, copy long, start int", windows_of), "windows")
    # Written out, so that the join can split a passage that very many documents share.
    first = stored(found.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("window", "first"), "first")
    later = (found.join(first, "window").filter("id > first").groupBy(F.col("id").alias(key), F.col("copy").alias(copy))
             .agg(F.collect_list("start").alias(gone)))

    rows = (docs.withColumn(key, F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)))
            .withColumn(copy, F.xxhash64(F.coalesce(F.col(text), F.lit("")))).join(later, [key, copy], "left"))
    text_at, gone_at = rows.columns.index(text), rows.columns.index(gone)

    def remove(piece: pa.RecordBatch) -> list[pa.Array]:
        totals, removed, kept, begins, ends, sizes = [], [], [], [], [], []
        for text_, starts in zip(piece.column(text_at), piece.column(gone_at)):
            words = (text_.as_buffer().to_pybytes() if text_.is_valid else b"").split()
            totals.append(len(words))
            a, b = merged(starts.values.to_numpy(), window) if starts.is_valid else (np.zeros(0, np.int64),) * 2
            if len(a):
                stays = np.ones(len(words), bool)
                for x, y in zip(a, b):
                    stays[x:y] = False
                words = compress(words, stays.tolist())
            begins.append(a)
            ends.append(b)
            sizes.append(len(a))
            removed.append(int((b - a).sum()))
            kept.append(b" ".join(words).decode())
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int32()) for x in (begins, ends)], ["start", "end"])
        return [pa.array(totals, pa.int64()), lists(spans, np.array(sizes)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    return with_columns(rows, "n_words long, removed array<struct<start: int, end: int>>, n_removed long, kept_text string", remove, text, drop=(key, copy, gone))
