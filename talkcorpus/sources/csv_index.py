"""CSV hand-over files: an index written with a header and read back with a
declared schema, applying the missing-value tokens of such files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import NA_TOKENS

_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_index_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("split",)) -> None:
    """CSV with a header per partition folder, no row numbers."""
    w = df.write.mode("overwrite").options(**_CSV)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_index_csv(spark: SparkSession, path: str, schema: T.StructType,
                   na_tokens: Sequence[str] | None = tuple(NA_TOKENS)) -> DataFrame:
    """Read with ``schema``; a text field equal to one of ``na_tokens``
    (exact, case-sensitive) or empty becomes null."""
    df = spark.read.schema(schema).options(**_CSV).csv(path)
    if na_tokens:
        tokens = list(na_tokens)
        df = df.select(*[F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schema.fields])
    return df.select(*[f.name for f in schema.fields])
