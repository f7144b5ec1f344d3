"""Latest-row selection per key: the building block of result upkeep.

One row per key: the greatest time stamp; among different rows that share it
a non-null value wins over null, then the smallest value in binary order
(then the remaining columns), so the choice never depends on arrival order.
Each task keeps one row per key before the shuffle, so hot keys cost no more than
cold ones, and the rows travel as they are, each text once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    others = [c for c in rest if c not in (ts, value)]
    # Plain columns only: whatever is computed here would be shuffled as well.
    newest = Window.partitionBy(*keys).orderBy(F.desc_nulls_first(ts), F.asc_nulls_last(value), *others)
    return df.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") == 1).select(*keys, *rest)


def latest_hypotheses(hyps: DataFrame) -> DataFrame:
    """One recogniser output per (segment_id, model): the most recently decoded."""
    return latest_per_key(hyps.select("segment_id", "model", "talk_id", "hypothesis", "decoded_at"),
                          ["segment_id", "model"], "decoded_at", "hypothesis")


def latest_mt_outputs(outputs: DataFrame) -> DataFrame:
    """One translation per (segment_id, tgt_lang, system): the most recent."""
    return latest_per_key(outputs.select("segment_id", "tgt_lang", "system", "prediction", "produced_at"),
                          ["segment_id", "tgt_lang", "system"], "produced_at", "prediction")


def merge_latest(stored: DataFrame, batch: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Upsert: the stored table with each key replaced by the batch row that
    wins the latest-row rule; merging the same batch twice changes nothing."""
    return latest_per_key(stored.unionByName(batch.select(*stored.columns)), keys, ts, value)
