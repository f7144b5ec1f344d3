"""Repeatable samples that do not depend on partitioning.

Rows are ordered by a seeded hash of their content (ties broken by the
content itself), so the same seed picks the same rows however the input is
split.  Exact sizes per group come from a distributed rank, never from a
Bernoulli ``sample``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import number_in_blocks

BLOCK_BITS = 16  # leading hash bits that name a block of the shuffled order


def row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows; a per-task top-n, then a merge of n per task."""
    return df.orderBy(row_hash(df, seed), *df.columns).limit(n)


def sample_fraction(df: DataFrame, group: Sequence[str], frac: float, seed: int,
                    rounding: str = "half_even", order_col: str | None = None) -> DataFrame:
    """Per group exactly round(frac·n) rows (``rounding='floor'``: floor(frac·n)),
    taken in seeded-hash order; ``order_col`` keeps the 0-based position."""
    group = list(group)
    cols = df.columns
    h = df.withColumn("_h", row_hash(df, seed))
    ranked = number_in_blocks(h, group, ["_h", *[c for c in cols if c not in group]],
                              F.shiftright("_h", 64 - BLOCK_BITS), out="_rank", once=True)
    sizes = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    k = F.lit(frac) * F.col("_n")
    k = F.bround(k, 0) if rounding == "half_even" else F.floor(k)
    sizes = sizes.select(*group, k.cast("long").alias("_k"))
    out = ranked.join(sizes, group).filter(F.col("_rank") < F.col("_k"))
    keep = cols + ([F.col("_rank").alias(order_col)] if order_col else [])
    return out.select(*keep)
