"""Declared-schema access to a folder of corpus tables (one parquet per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.INPUTS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Corpus:
    """The raw tables of one corpus folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def segment_lines(self) -> DataFrame:
        return self.table("segment_lines")

    @cached_property
    def text_lines(self) -> DataFrame:
        return self.table("text_lines")

    @cached_property
    def archive_members(self) -> DataFrame:
        return self.table("archive_members")

    @cached_property
    def recordings(self) -> DataFrame:
        return self.table("recordings")

    @cached_property
    def asr_hypotheses(self) -> DataFrame:
        return self.table("asr_hypotheses")

    @cached_property
    def mt_outputs(self) -> DataFrame:
        return self.table("mt_outputs")

    @cached_property
    def train_log(self) -> DataFrame:
        return self.table("train_log")

    @cached_property
    def token_scores(self) -> DataFrame:
        return self.table("token_scores")

    @cached_property
    def subword_vocab(self) -> DataFrame:
        return self.table("subword_vocab")


def load_splits(spark: SparkSession, paths: dict[str, str], schema=None, fmt: str = "parquet",
                **options) -> DataFrame:
    """Several files as one table with a ``split`` column naming each file's
    split (e.g. {"train": ..., "valid": ...}); columns are matched by name."""
    out = None
    for split, path in paths.items():
        reader = spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        part = reader.load(path).withColumn("split", F.lit(split))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no split paths given")
    return out
