"""Subtitle jobs: numbered cues, one subtitle document and one plain
transcript per talk, and the file writers for both."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audio as au
from ..operators import index as ix
from ..operators import latest as lt
from ..operators import subtitles as st
from ..sources.named_files import write_named_files
from ..sources.tables import Corpus
from . import asr as pasr
from . import index as pix


def srt_cues(spark: SparkSession, folder: str, model: str = pasr.DEFAULT_MODEL) -> DataFrame:
    """Transcribed segments of each talk numbered as subtitle cues."""
    return st.srt_cues(pasr.attach_predictions(spark, folder), model)


def srt_documents(spark: SparkSession, folder: str, model: str = pasr.DEFAULT_MODEL) -> DataFrame:
    """One subtitle document per talk."""
    return st.srt_documents(srt_cues(spark, folder, model))


def plain_transcripts(spark: SparkSession, folder: str, model: str = pasr.DEFAULT_MODEL) -> DataFrame:
    """The whole transcript of each talk as plain text."""
    return st.plain_transcripts(srt_cues(spark, folder, model))


def translated_subtitles(spark: SparkSession, folder: str) -> DataFrame:
    """One subtitle document per talk, target language and translation system."""
    c = Corpus(spark, folder)
    cues = st.translated_cues(ix.parse_segments(c.segment_lines, ["fr-fr"]), lt.latest_mt_outputs(c.mt_outputs))
    return st.srt_documents(cues, st.DOCUMENT)


def caption_talks(audio: DataFrame, make_model) -> DataFrame:
    """One subtitle document per recording (``talk_id``, ``content`` = WAV bytes).
    ``make_model()`` gives a function from 16 kHz samples (int16 array) to timed
    phrases (start second, end second, text)."""
    @F.pandas_udf("array<struct<start: double, end: double, text: string>>")
    def hear(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = make_model()
        for pcm in batches:
            yield pd.Series([[dict(zip(("start", "end", "text"), p)) for p in model(np.frombuffer(x, dtype="<i2"))]
                             for x in pcm], dtype=object)
    talks = au.whole_recordings(au.standardize_audio(audio))
    return st.phrase_documents(talks.select("talk_id", hear("pcm").alias("phrases")))


def write_documents_job(docs: DataFrame, text_col: str, out: str, by: Sequence[str] = ("talk_id",)) -> None:
    """One UTF-8 text file per talk under ``out/talk_id=<id>/`` (or one folder
    level for each column of ``by``), ending in a line feed (the writer adds it, so one at the end of the text is not doubled)."""
    (docs.select(*by, F.regexp_replace(text_col, r"\n\z", "").alias(text_col))
         .repartition(*by).write.mode("overwrite").partitionBy(*by).text(out))


def write_subtitle_files(docs: DataFrame, root: str, by: Sequence[str] = ("talk_id",)) -> None:
    """One UTF-8 file ``<root>/<talk_id>.srt`` for each subtitle document (with further
    columns in ``by``: a folder for each value before the last)."""
    write_named_files(docs.select(F.concat(F.concat_ws("/", *by), F.lit(".srt")).alias("file"), F.col("srt").alias("content")), root)


# Reference SQL (DuckDB): cues of the default model, stamps rounded once to
# whole milliseconds (half up) on the exact decimal value.
REFERENCE_SQL_QUERIES = ("srt_cues",)


def _stamp_sql(x: str) -> str:
    ms = f"CAST(round(CAST({x} AS DECIMAL(30,9)) * 1000, 0) AS BIGINT)"
    return (f"printf('%02d:%02d:%02d,%03d', {ms} // 3600000, ({ms} // 60000) % 60, "
            f"({ms} // 1000) % 60, {ms} % 1000)")


SRT_CUES_SQL = f"""WITH {pix.LINES_SQL_CTE},
latest AS ({pasr.LATEST_HYPOTHESES_SQL}),
rows AS (
  SELECT a.talk_id, a.segment_id, a.start_time, a.end_time,
         nullif(regexp_replace(l.hypothesis, '^{pix._WS}+|{pix._WS}+$', '', 'g'), '') AS text
  FROM asr a JOIN latest l ON l.segment_id = a.segment_id AND l.model = '{pasr.DEFAULT_MODEL}'
  WHERE a.start_time IS NOT NULL AND a.end_time IS NOT NULL)
SELECT talk_id,
       CAST(row_number() OVER (PARTITION BY talk_id ORDER BY start_time, segment_id, end_time, text) AS INTEGER)
         AS cue_no,
       segment_id, {_stamp_sql("start_time")} AS start_ts, {_stamp_sql("end_time")} AS end_ts, text
FROM rows WHERE text IS NOT NULL"""
