"""Numbered lines of text files of any size.

Spark reads a large file in byte ranges, each in its own task.  No task knows how
many lines come before its range, so lines are first numbered within
their range, and the counts of the ranges then give each range its first number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, line_no, line) of text files, numbered from 0 in file order.

    Lines end at \\n, \\r\\n or \\r, also where two ranges meet; a final line ending
    gives no extra empty line, and blank lines are kept.  The ranges are
    written to the checkpoint folder once, so that lines and counts see the same ranges
    even if Spark computes a part of them again.
    """
    checkpoint_root(spark)
    # Paths come percent-encoded, but for plus signs.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(paths).select(path.alias("path"), F.col("_metadata.file_block_start").alias("_start"),
                                          F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")).checkpoint()
    ranges = lines.groupBy("path", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("path", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(shifts, ["path", "_start"]).select("path", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def extracted_lines(spark: SparkSession, root: str, members: str = "*/data/*/txt/*") -> DataFrame:
    """(archive, member, line_no, line) of archives unpacked as
    ``<root>/<archive>/<member>``: the shape that the index jobs read."""
    lines = read_lines(spark, f"{root.rstrip('/')}/*/{members}")
    # The member's path has as many levels as the pattern, the archive is the level above.
    depth = members.count("/") + 1
    parts = F.split("path", "/")
    name = F.element_at(parts, -depth - 1)
    member = F.array_join(F.slice(parts, -depth, depth), "/")
    return lines.select(name.alias("archive"), member.alias("member"), "line_no", "line")
