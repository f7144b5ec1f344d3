"""Training batches: assignment and padding.

Validation and test pairs are batched in segment_id order (a distributed
rank, no single-partition window).  Training pairs are shuffled with a seeded
hash and cut into buckets whose count grows with the data; every bucket is
numbered on its own, so at most one batch per bucket is short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import mask_padding, pad_ids
from .ordering import number_by_range

BUCKET_ROWS = 1 << 20


def assign_batches(pairs: DataFrame, size: int = 32, seed: int = 42,
                   bucket_rows: int = BUCKET_ROWS, shuffled_splits=("train",)) -> DataFrame:
    """``batch_id`` per row; keeps the input columns."""
    cols = pairs.columns
    is_train = F.col("split").isin(*shuffled_splits)
    ordered = number_by_range(pairs.filter(~is_train), ["split", "lang"],
                              ["segment_id", *[c for c in cols if c not in ("split", "lang", "segment_id")]],
                              out="_rank")
    ordered = ordered.withColumn("batch_id", F.floor(F.col("_rank") / size).cast("long")).drop("_rank")

    # The shuffle key hashes the row's keys only, so bucket sizes and batch
    # offsets come from key-only counts and the (possibly costly) columns of
    # the rows are computed once, in the numbering pass.
    train = pairs.filter(is_train).withColumn("_h", F.xxhash64(F.lit(seed), "split", "lang", "segment_id"))
    n_buckets = (train.groupBy("split", "lang").agg(F.count(F.lit(1)).alias("_n"))
                 .select("split", "lang", F.greatest(F.ceil(F.col("_n") / bucket_rows), F.lit(1)).alias("_nb")))
    train = train.join(F.broadcast(n_buckets), ["split", "lang"]).withColumn("_b", F.pmod("_h", "_nb"))
    per_bucket = train.groupBy("split", "lang", "_b").agg(F.ceil(F.count(F.lit(1)) / size).alias("_batches"))
    before = Window.partitionBy("split", "lang").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("split", "lang", "_b", F.coalesce(F.sum("_batches").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("split", "lang", "_b").orderBy("_h", *cols)
    train = train.withColumn("_local", F.floor((F.row_number().over(w) - 1) / size))
    # One offset row per bucket, and a bucket holds ``bucket_rows`` rows: the
    # table is at most rows / 2^20 entries, small enough to broadcast.
    train = (train.join(F.broadcast(offsets), ["split", "lang", "_b"])
             .withColumn("batch_id", (F.col("_off") + F.col("_local")).cast("long")))
    return ordered.select(*cols, "batch_id").unionByName(train.select(*cols, "batch_id"))


def pad_batches(batched: DataFrame) -> DataFrame:
    """Right-pad src and tgt with 0 to the longest of their batch."""
    w = Window.partitionBy("split", "lang", "batch_id")
    return batched.select("split", "lang", "batch_id", "segment_id",
                          pad_ids("src", F.max(F.size("src")).over(w)).alias("src_pad"),
                          pad_ids("tgt", F.max(F.size("tgt")).over(w)).alias("tgt_pad"))


def to_labels(padded: DataFrame) -> DataFrame:
    """Target ids as training labels: padding replaced by the ignore marker."""
    return padded.withColumn("labels", mask_padding("tgt_pad"))
