"""Recognition jobs: latest transcripts, attachment to the speech index,
scoring and the evaluation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import asr_eval as ae
from ..operators import latest as lt
from ..operators import phrases as ph
from ..sources.tables import Corpus
from . import index as pix

DEFAULT_MODEL = "fr-medium-v2"
DEFAULT_CUT = "2026-03-01 00:00:00"


def models_of(hyps: DataFrame) -> list[str]:
    """Model names present in a hypotheses table (a tiny distinct aggregate)."""
    return sorted(r[0] for r in hyps.select("model").distinct().collect())


def latest_hypotheses(spark: SparkSession, folder: str) -> DataFrame:
    """One recogniser output per segment and model: the most recently decoded."""
    return lt.latest_hypotheses(Corpus(spark, folder).asr_hypotheses)


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech-index row with each model's transcript (null when none)."""
    hyps = Corpus(spark, folder).asr_hypotheses
    return ae.attach_predictions(pix.asr_index(spark, folder), lt.latest_hypotheses(hyps), models_of(hyps))


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    return ae.normalize_transcripts(attach_predictions(spark, folder))


def normalize_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased, punctuation-free, single-spaced references and transcripts."""
    return normalized(spark, folder).select("model", "split", "segment_id", "ref_norm", "hyp_norm")


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with every attached column kept (talk, raw texts)."""
    return ae.score_segments(normalized(spark, folder))


def score_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment and model: normalised texts, edit counts and WER."""
    return scored(spark, folder).select(*ae.SCORE_COLUMNS)


def corpus_wer_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus WER per model and split."""
    return ae.corpus_wer(scored(spark, folder), ["model", "split"])


def corpus_cer_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus CER per model and split."""
    return ae.corpus_cer(scored(spark, folder), ["model", "split"])


def wer_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus WER and CER per model with a whole-percent label."""
    return ae.wer_by_model(scored(spark, folder))


def error_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Segments and WER per model for noise, digits, proper nouns, standard."""
    return ae.error_categories(scored(spark, folder))


def worst_segments(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n highest-WER segments per model."""
    return ae.worst_segments(scored(spark, folder), n)


def digit_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Segments with a digit in the reference and at least one word error."""
    return ae.digit_errors(scored(spark, folder))


def word_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, which reference words come out as which others, how often."""
    return ae.word_confusions(scored(spark, folder))


def consensus_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment the transcript on which the recognisers agree best, and how far apart they are."""
    return ae.consensus_transcripts(latest_hypotheses(spark, folder)).select(
        "segment_id", "candidates", "model", "text_pred", "distance")


def consensus_job(spark: SparkSession, folder: str, store: str, model: str = "consensus") -> DataFrame:
    """Add the combined transcripts to the stored results table as those of a further
    ``model``, and return the table's current rows.  Earlier combined transcripts take no
    part in the comparison, so a rerun gives the same."""
    others = latest_hypotheses(spark, folder).filter(F.col("model") != model)
    combined = ae.consensus_transcripts(others).select(
        "segment_id", F.lit(model).alias("model"), "talk_id", F.col("text_pred").alias("hypothesis"), "decoded_at")
    return upsert_results_job(spark, store, combined, model)


def spoken_words(spark: SparkSession, folder: str) -> DataFrame:
    """The running words of every talk, with the segments they stand in."""
    return ph.spoken_words(pix.asr_index(spark, folder))


def find_phrases(spark: SparkSession, folder: str, phrases: DataFrame) -> DataFrame:
    """Where in the talks each of the ``phrases`` (phrase) is spoken, for a viewer to jump to."""
    return ph.find_phrases(spoken_words(spark, folder), phrases)


def wer_by_talk(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus WER per model and talk."""
    return ae.wer_by_talk(scored(spark, folder))


def evaluate_asr(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: scored segments, rows without transcript, WER and CER."""
    return ae.evaluation_summary(attach_predictions(spark, folder))


def evaluate_asr_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the results table, scored segments and the category and worst
    segment reports under ``out``; return the per-model summary."""
    from ..sources.writers import write_table
    attached = attach_predictions(spark, folder)
    write_table(attached, f"{out}/results", ["model"])
    results = spark.read.parquet(f"{out}/results")
    scored_rows = ae.score_segments(ae.normalize_transcripts(results.select(*ae.ATTACHED_COLUMNS)))
    write_table(scored_rows, f"{out}/scored", ["model"])
    scored_rows = spark.read.parquet(f"{out}/scored")
    write_table(ae.error_categories(scored_rows), f"{out}/error_categories")
    write_table(ae.worst_segments(scored_rows), f"{out}/worst_segments")
    return ae.evaluate_asr(results, scored_rows)


def resume_transcription(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Speech-index rows the model has not transcribed yet."""
    return ae.resume_transcription(pix.asr_index(spark, folder), Corpus(spark, folder).asr_hypotheses, model)


def upsert_asr_results(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Results stored before ``cut`` merged with the rows decoded from ``cut`` on."""
    hyps = Corpus(spark, folder).asr_hypotheses.select("segment_id", "model", "talk_id",
                                                       "hypothesis", "decoded_at")
    before = F.col("decoded_at") < F.to_timestamp(F.lit(cut))
    stored = lt.latest_hypotheses(hyps.filter(before))
    return lt.merge_latest(stored, hyps.filter(~before), ["segment_id", "model"], "decoded_at", "hypothesis")


def upsert_results_job(spark: SparkSession, store: str, batch: DataFrame, name: str) -> DataFrame:
    """Add a named batch of recogniser rows to the stored results table and
    return its current rows; running the same batch again changes nothing."""
    from ..streaming.results import append_results, current_results
    append_results(lt.latest_hypotheses(batch), store, name)
    return current_results(spark, store)


def latest_hypotheses_job(spark: SparkSession, folder: str, store: str) -> None:
    """Write the current results table, replacing the partitions of the models present."""
    from ..sources.writers import replace_partitions
    replace_partitions(latest_hypotheses(spark, folder), store, ["model"])


# Reference SQL (DuckDB): latest output per key, ties decided as the job does.
REFERENCE_SQL_QUERIES = ("latest_hypotheses", "normalize_transcripts")

LATEST_HYPOTHESES_SQL = """
SELECT segment_id, model, talk_id, hypothesis, decoded_at
FROM (SELECT DISTINCT segment_id, model, talk_id, hypothesis, decoded_at FROM asr_hypotheses)
QUALIFY row_number() OVER (PARTITION BY segment_id, model
                           ORDER BY decoded_at DESC, hypothesis IS NULL, hypothesis, talk_id) = 1"""


def transcribe_segments(clips: DataFrame, make_model) -> DataFrame:
    """(split, segment_id, talk_id, text_pred): every clip (``wav`` bytes,
    e.g. from ``slice_segments``) run through the recogniser built by
    ``make_model()``, transcripts stripped; a missing clip gives null."""
    from ..operators.predict import predict_column
    return predict_column(clips.select("split", "segment_id", "talk_id", "wav"), "wav", "text_pred",
                          make_model).drop("wav")


def _normalized_sql(x: str) -> str:
    ws = pix._WS
    lowered = f"regexp_replace(lower({x}), '\\p{{P}}', '', 'g')"
    folded = f"regexp_replace({lowered}, '{ws}{{2,}}', ' ', 'g')"
    return f"regexp_replace({folded}, '^{ws}+|{ws}+$', '', 'g')"


NORMALIZE_TRANSCRIPTS_SQL = f"""WITH {pix.LINES_SQL_CTE},
latest AS ({LATEST_HYPOTHESES_SQL}),
models AS (SELECT DISTINCT model FROM asr_hypotheses),
per_model AS (SELECT m.model, a.split, a.segment_id, a.text_fr FROM asr a, models m),
attached AS (
  SELECT p.model, p.split, p.segment_id, p.text_fr,
         nullif(regexp_replace(l.hypothesis, '^{pix._WS}+|{pix._WS}+$', '', 'g'), '') AS text_pred
  FROM per_model p LEFT JOIN latest l ON l.segment_id = p.segment_id AND l.model = p.model)
SELECT model, split, segment_id, {_normalized_sql("text_fr")} AS ref_norm,
       {_normalized_sql("text_pred")} AS hyp_norm
FROM attached WHERE text_fr IS NOT NULL AND text_pred IS NOT NULL"""


def transcribe_open_segments(segments: DataFrame, audio: DataFrame, store: str, make_model, run: int) -> DataFrame:
    """Transcribe the segments that the table at ``store`` lacks, add them with
    the number of this ``run``, and return the table.

    ``segments`` (segment_id, talk_id, split, start_time, end_time) may repeat a
    segment; ``audio`` holds the recordings (talk_id, content).  A segment without
    usable sound is stored with a null text and counts as done.  Whatever a
    stopped run has stored is found by the next one, which adds only the rest."""
    from ..operators import audio as au
    from ..sources.writers import path_exists
    spark = segments.sparkSession
    schema = "segment_id string, talk_id string, split string, text_pred string, run int"
    todo = segments.dropDuplicates(["segment_id"])
    if path_exists(spark, store):
        todo = todo.join(spark.read.schema(schema).parquet(store), "segment_id", "left_anti")
    texts = transcribe_segments(au.clips_of(todo, audio), make_model).select("segment_id", "text_pred")
    rows = todo.join(texts, "segment_id", "left").select("segment_id", "talk_id", "split", "text_pred",
                                                         F.lit(run).alias("run"))
    rows.write.mode("append").parquet(store)
    return spark.read.schema(schema).parquet(store)
