"""Distributed numbering of ordered rows within groups.

A window ``row_number() over (partition by g order by k)`` puts a whole group
into one task; a corpus member or a talk can hold a third of all rows.  Both
helpers here number rows in bounded pieces and add per-piece offsets computed
on a small count table, so no task ever holds more than one piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def number_in_blocks(df: DataFrame, group: Sequence[str], order: Sequence, block: Column,
                     out: str = "seq_no", once: bool = False) -> DataFrame:
    """0-based position of each row within ``group`` in ``order``.

    ``block`` must be a non-decreasing function of the order (for instance
    ``floor(line_no / 65536)`` or ``floor(start_time / 3600)``); rows are
    numbered inside each (group, block) piece and shifted by the row count of
    the earlier pieces of the group.

    Rows and counts each read ``df``.  With ``once``, for an input that is costly to compute, the
    numbered pieces are written to the checkpoint folder and both read these.
    """
    group = list(group)
    base = df.withColumn("_blk", block)
    local = Window.partitionBy(*group, "_blk").orderBy(*order)
    d = base.withColumn("_local", F.row_number().over(local) - 1)
    if once:
        checkpoint_root(df.sparkSession)
        base = d = d.checkpoint()
    counts = base.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (d.join(offsets, [*group, "_blk"])
             .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
             .drop("_blk", "_local", "_off"))


def number_by_range(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    out: str = "rank", size: str | None = None) -> DataFrame:
    """0-based rank within ``group`` by ``order`` for keys with no numeric
    block (strings, hashes): rows are range-partitioned on (group, order) so
    that each partition holds a contiguous run of the order, numbered locally
    and shifted by the row counts of the earlier partitions of the group.
    With ``size``, a column of whole numbers, the rank is the size of all rows before, not their number.

    The ranged rows are written to the checkpoint folder first: both the rows
    and their counts then see the same partition numbers, whatever Spark
    computes again."""
    group, order = list(group), list(order)
    checkpoint_root(df.sparkSession)
    base = df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    d = base.withColumn("_local", F.coalesce(F.sum(size).over(earlier), F.lit(0)) if size else F.row_number().over(local) - 1)
    counts = base.groupBy(*group, "_pid").agg((F.sum(size) if size else F.count(F.lit(1))).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (d.join(offsets, [*group, "_pid"])
             .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
             .drop("_pid", "_local", "_off"))
