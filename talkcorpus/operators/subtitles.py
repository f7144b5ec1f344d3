"""Subtitle cues, subtitle documents and plain transcripts per talk.

Cues are numbered in time order per talk with the block numbering of
``ordering`` (blocks of one hour of talk time), so a talk that spans days is
numbered by many tasks.  Documents are concatenated in two levels: bounded
runs of cues first, then the runs of a talk in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_or_null, word_count
from ..functions.timestamps import srt_timestamp
from .ordering import number_in_blocks

CUES_PER_RUN = 4096
DOCUMENT = ["talk_id", "lang", "system"]  # one translated subtitle file each


def srt_cues(attached: DataFrame, model: str) -> DataFrame:
    """cue_no 1, 2, … per talk by (start_time, segment_id, end_time), with stamps."""
    rows = attached.filter((F.col("model") == model) & F.col("text_pred").isNotNull()
                           & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    numbered = number_in_blocks(rows, ["talk_id"], ["start_time", "segment_id", "end_time", "text_pred"],
                                F.floor(F.col("start_time") / 3600), out="_pos", once=True)
    return numbered.select("talk_id", (F.col("_pos") + 1).cast("int").alias("cue_no"), "segment_id",
                           srt_timestamp("start_time").alias("start_ts"),
                           srt_timestamp("end_time").alias("end_ts"), F.col("text_pred").alias("text"))


def translated_cues(segments: DataFrame, latest: DataFrame) -> DataFrame:
    """Cues numbered per talk, language and system from the latest translations
    of timed segments; a segment listed repeatedly gives one cue."""
    timed = (segments.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
             .select("talk_id", "segment_id", "start_time", "end_time").distinct())
    rows = (latest.select("segment_id", F.col("tgt_lang").alias("lang"), "system",
                          strip_or_null("prediction").alias("text"))
            .filter(F.col("text").isNotNull()).join(timed, "segment_id"))
    numbered = number_in_blocks(rows, DOCUMENT, ["start_time", "segment_id", "end_time"],
                                F.floor(F.col("start_time") / 3600), out="_pos", once=True)
    return numbered.select(*DOCUMENT, (F.col("_pos") + 1).cast("int").alias("cue_no"), "segment_id",
                           srt_timestamp("start_time").alias("start_ts"),
                           srt_timestamp("end_time").alias("end_ts"), "text")


def _join_in_order(pieces: DataFrame, value: str, sep: str, out: str, by: Sequence[str] = ("talk_id",)) -> DataFrame:
    """Per document (``by``), ``value`` of all rows joined by ``sep`` in ``cue_no`` order,
    built from runs of at most CUES_PER_RUN cues."""
    runs = (pieces.withColumn("_run", F.floor((F.col("cue_no") - 1) / CUES_PER_RUN))
            .groupBy(*by, "_run")
            .agg(F.array_sort(F.collect_list(F.struct("cue_no", value))).alias("_c"),
                 F.count(F.lit(1)).alias("_n"), F.sum(word_count(value)).alias("_w"))
            .select(*by, "_run", "_n", "_w",
                    F.array_join(F.transform("_c", lambda x: x[value]), sep).alias("_s")))
    return (runs.groupBy(*by)
            .agg(F.array_sort(F.collect_list(F.struct("_run", "_s"))).alias("_r"),
                 F.sum("_n").alias("_n"), F.sum("_w").alias("_w"))
            .select(*by, F.array_join(F.transform("_r", lambda x: x["_s"]), sep).alias(out),
                    "_n", "_w"))


def srt_documents(cues: DataFrame, by: Sequence[str] = ("talk_id",)) -> DataFrame:
    """One subtitle document per talk (or per ``by``): ``n\\nstart --> end\\ntext\\n\\n`` per cue."""
    blocks = cues.select(*by, "cue_no", F.concat(
        F.col("cue_no").cast("string"), F.lit("\n"), "start_ts", F.lit(" --> "), "end_ts",
        F.lit("\n"), "text", F.lit("\n\n")).alias("block"))
    docs = _join_in_order(blocks, "block", "", "srt", by)
    return docs.select(*by, F.col("_n").cast("int").alias("n_cues"), "srt")


def plain_transcripts(cues: DataFrame) -> DataFrame:
    """The cue texts of each talk joined by single spaces, with the word count."""
    docs = _join_in_order(cues, "text", " ", "transcript")
    return docs.select("talk_id", "transcript", F.col("_w").cast("long").alias("words"))


def phrase_documents(phrases: DataFrame) -> DataFrame:
    """(talk_id, phrases array<struct<start, end, text>>) as one subtitle
    document per talk, phrases in time order; none give an empty document."""
    def cue(p, i):
        return F.concat((i + 1).cast("string"), F.lit("\n"), srt_timestamp(p["start"]), F.lit(" --> "),
                        srt_timestamp(p["end"]), F.lit("\n"), F.coalesce(strip_or_null(p["text"]), F.lit("")), F.lit("\n\n"))
    return phrases.select("talk_id", F.size("phrases").alias("n_cues"),
                          F.array_join(F.transform(F.array_sort("phrases"), cue), "").alias("srt"))
