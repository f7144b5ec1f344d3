"""Streaming jobs run to completion over the files present now
(``availableNow``); the same functions keep running on a live folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..streaming import results as rs
from . import index as pix


def streaming_latest_hypotheses(spark: SparkSession, folder: str, store: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """The results table maintained by upsert from the stream of recogniser rows."""
    work = scratch_path(spark, "results-stream")
    store, checkpoint = store or f"{work}/results", checkpoint or f"{work}/checkpoint"
    rs.run_results_upkeep(rs.hypothesis_stream(spark, folder), store, checkpoint).awaitTermination()
    return rs.current_results(spark, store)


def streaming_asr_wer(spark: SparkSession, folder: str, store: str | None = None,
                      checkpoint: str | None = None, index: str | None = None) -> DataFrame:
    """Corpus WER per model kept current while recogniser rows stream in.
    ``index`` is a stored speech index; without one it is built and stored first."""
    work = scratch_path(spark, "wer-stream")
    store, checkpoint = store or f"{work}/results", checkpoint or f"{work}/checkpoint"
    if index is None:
        index = f"{work}/asr-index"
        pix.asr_index(spark, folder).write.parquet(index)
    rs.run_results_upkeep(rs.hypothesis_stream(spark, folder), store, checkpoint,
                          asr_index=spark.read.parquet(index)).awaitTermination()
    return rs.wer_by_model(spark, store)
