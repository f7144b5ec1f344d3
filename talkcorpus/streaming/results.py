"""Stream upkeep of the recognition results.

Recogniser rows arrive as files.  Each micro-batch is reduced to its latest row
per (segment_id, model) and written as one more batch folder of the results
table, so it costs what the batch costs however long the history is.  Readers
take the latest row per key over all batches: late rows count unless a newer
one is stored, and a redelivered row changes nothing.  A micro-batch that was in
flight when the query stopped is written again under the same name.

For a running word error rate the rows also carry the edits and words of their
segment, scored once on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import asr_eval as ae
from ..operators import latest as lt

KEYS = ["segment_id", "model"]


def hypothesis_stream(spark: SparkSession, folder: str, name: str = "asr_hypotheses",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Recogniser rows of ``<folder>/<name>*`` as a file stream with the declared schema;
    each match may be a file or a folder of part files."""
    reader = spark.readStream.schema(schemas.ASR_HYPOTHESES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*")


def append_results(rows: DataFrame, store: str, batch: str) -> None:
    """Add recogniser rows to the results table as the named batch; a batch
    written again under its name replaces itself."""
    rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch}")


def current_results(spark: SparkSession, store: str) -> DataFrame:
    """The latest row per (segment_id, model) over all batches."""
    return lt.latest_hypotheses(spark.read.parquet(store))


def run_results_upkeep(stream: DataFrame, store: str, checkpoint: str, asr_index: DataFrame | None = None):
    """Start the upkeep query and return it; with ``asr_index`` (a stored
    table: every micro-batch reads it) the rows carry their scores.  ``store``
    and ``checkpoint`` belong together: start both anew or neither."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = lt.latest_hypotheses(batch)
        if asr_index is not None:
            rows = rows.join(key_scores(rows, asr_index), KEYS, "left")
        append_results(rows, store, f"stream-{batch_id}")

    return (stream.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def key_scores(results: DataFrame, asr_index: DataFrame) -> DataFrame:
    """Per (segment_id, model): summed edits and words over the segment's index rows."""
    attached = (asr_index.join(results.select(*KEYS, "hypothesis"), "segment_id")
                .withColumn("text_pred", ae.strip_or_null("hypothesis")))
    scored = ae.score_segments(ae.normalize_transcripts(attached))
    return scored.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("segments"),
                                     F.sum("word_ed").alias("edits"), F.sum("n_words").alias("words"))


def wer_by_model(spark: SparkSession, store: str) -> DataFrame:
    """Corpus WER per model from the latest scored row of every key."""
    rows = spark.read.parquet(store).select(*KEYS, "talk_id", "hypothesis", "decoded_at", "segments", "edits", "words")
    latest = lt.latest_per_key(rows, KEYS, "decoded_at", "hypothesis").filter(F.col("segments").isNotNull())
    return latest.groupBy("model").agg(F.sum("segments").alias("segments"),
                                       (F.sum("edits") / F.sum("words")).alias("wer"))
