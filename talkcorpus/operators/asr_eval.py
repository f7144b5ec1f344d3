"""Recognition evaluation: attach transcripts to the speech index, normalise,
score word and character edits per segment and report corpus rates.

Corpus rates are ratios of sums (micro averages), so every report is one
ordinary aggregation with map-side combine; the per-segment scores are one
projection of built-in expressions with no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.editdist import char_edit_distance, token_edit_distance
from ..functions.numbers import ratio_half_up
from ..functions.text import (has_digit, has_proper_noun, is_noise, normalize_transcript, py_strip,
                              split_spaces, strip_or_null)

ATTACHED_COLUMNS = ["model", "split", "segment_id", "talk_id", "start_time", "end_time",
                    "text_fr", "text_pred"]
SCORE_COLUMNS = ["model", "split", "segment_id", "ref_norm", "hyp_norm", "n_words", "word_ed",
                 "n_chars", "char_ed", "wer"]


def attach_predictions(asr: DataFrame, latest: DataFrame, models: Sequence[str]) -> DataFrame:
    """Every index row once per model, left-joined to that model's transcript
    (stripped; empty or missing → null)."""
    per_model = asr.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    preds = latest.select("segment_id", "model", strip_or_null("hypothesis").alias("text_pred"))
    # The transcripts are the largest table and grow with the corpus: join by
    # shuffling both sides on the key rather than broadcasting, so the
    # per-model rows (and the scoring after them) spread over all partitions.
    return (per_model.join(preds.hint("shuffle_merge"), ["segment_id", "model"], "left")
            .select(*ATTACHED_COLUMNS))


def normalize_transcripts(attached: DataFrame) -> DataFrame:
    """ref_norm / hyp_norm for rows that have both a reference and a transcript."""
    return (attached.filter(F.col("text_fr").isNotNull() & F.col("text_pred").isNotNull())
            .withColumn("ref_norm", normalize_transcript("text_fr"))
            .withColumn("hyp_norm", normalize_transcript("text_pred")))


def score_segments(normalized: DataFrame) -> DataFrame:
    """Word and character edit counts and the segment WER (rows with an empty
    normalised reference are left out).  Keeps the input columns."""
    ref_w, hyp_w = split_spaces("ref_norm"), split_spaces("hyp_norm")
    return (normalized.filter(F.col("ref_norm") != "")
            .withColumn("n_words", F.size(ref_w).cast("long"))
            .withColumn("word_ed", token_edit_distance(ref_w, hyp_w).cast("long"))
            .withColumn("n_chars", F.length("ref_norm").cast("long"))
            .withColumn("char_ed", char_edit_distance("ref_norm", "hyp_norm").cast("long"))
            .withColumn("wer", F.col("word_ed") / F.col("n_words")))


def corpus_rates(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """segments, words, edits, wer, chars, char edits, cer per group."""
    g = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("segments"),
                                F.sum("n_words").alias("words"), F.sum("word_ed").alias("edits"),
                                F.sum("n_chars").alias("chars"), F.sum("char_ed").alias("char_edits"))
    return (g.withColumn("wer", F.col("edits") / F.col("words"))
             .withColumn("cer", F.col("char_edits") / F.col("chars")))


def corpus_wer(scored: DataFrame, by: Sequence[str] = ("model", "split")) -> DataFrame:
    return corpus_rates(scored, by).select(*by, "segments", "words", "edits", "wer")


def corpus_cer(scored: DataFrame, by: Sequence[str] = ("model", "split")) -> DataFrame:
    return corpus_rates(scored, by).select(*by, "segments", F.col("chars"),
                                           F.col("char_edits").alias("edits"), "cer")


def wer_by_model(scored: DataFrame) -> DataFrame:
    """Per model: WER, CER and a whole-percent label (half up)."""
    r = corpus_rates(scored, ["model"])
    pct = ratio_half_up("edits", "words", 0, 100).cast("long")
    return r.select("model", "segments", "wer", "cer",
                    F.concat(pct.cast("string"), F.lit("%")).alias("wer_pct"))


def error_categories(scored: DataFrame) -> DataFrame:
    """Segments and WER per model for overlapping categories of the raw
    reference: noise tags, digits, proper nouns, and the rest ('standard')."""
    noise, digits, proper = is_noise("text_fr"), has_digit("text_fr"), has_proper_noun("text_fr")
    cats = F.array_compact(F.array(
        F.when(noise, F.lit("noise")), F.when(digits, F.lit("digits")),
        F.when(proper, F.lit("proper_noun")), F.when(~(noise | digits | proper), F.lit("standard"))))
    g = (scored.select("model", F.explode(cats).alias("category"), "word_ed", "n_words")
         .groupBy("model", "category").agg(F.count(F.lit(1)).alias("segments"),
                                            F.sum("word_ed").alias("_e"), F.sum("n_words").alias("_w")))
    return g.select("model", "category", "segments", (F.col("_e") / F.col("_w")).alias("wer"))


def worst_segments(scored: DataFrame, n: int = 10) -> DataFrame:
    """Per model the n rows with the highest WER (then segment_id).  The rank
    filter lets Spark keep a per-task top-n before the shuffle."""
    w = Window.partitionBy("model").orderBy(F.desc("wer"), "segment_id", "ref_norm", "hyp_norm")
    return (scored.select("model", "segment_id", "ref_norm", "hyp_norm", "wer")
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("model", "rank", "segment_id", "ref_norm", "hyp_norm", "wer"))


def digit_errors(scored: DataFrame) -> DataFrame:
    """Scored rows whose raw reference holds a decimal digit and that have a word error."""
    return (scored.filter(has_digit("text_fr") & (F.col("wer") > 0))
            .select("model", "split", "segment_id", "text_fr", "text_pred", "wer"))


def wer_by_talk(scored: DataFrame) -> DataFrame:
    return corpus_wer(scored, ["model", "talk_id"])


def evaluate_asr(attached: DataFrame, scored: DataFrame) -> DataFrame:
    """Per model: scored segments, WER, CER and how many rows had no transcript."""
    rates = corpus_rates(scored, ["model"]).select("model", "segments", "wer", "cer")
    unscored = attached.groupBy("model").agg(
        F.sum(F.col("text_pred").isNull().cast("long")).alias("unscored"))
    return (unscored.join(rates, "model", "left")
            .select("model", F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
                    "unscored", "wer", "cer"))


def resume_transcription(asr: DataFrame, hyps: DataFrame, model: str) -> DataFrame:
    """Index rows a model has not transcribed yet (a stored null counts as done)."""
    done = hyps.filter(F.col("model") == model).select("segment_id")
    return (asr.join(done, "segment_id", "left_anti")
            .select(F.lit(model).alias("model"), *asr.columns))


def evaluation_summary(attached: DataFrame) -> DataFrame:
    """``evaluate_asr`` in one pass over the attached rows: the scoring
    columns are computed only for rows that would be scored, and one
    aggregation per model gives the scored count, the rows without transcript
    and the corpus rates (the same sums as ``corpus_rates``)."""
    both = F.col("text_fr").isNotNull() & F.col("text_pred").isNotNull()
    d = attached.select("model", F.col("text_pred").isNull().cast("long").alias("_missing"),
                        F.when(both, normalize_transcript("text_fr")).alias("ref_norm"),
                        F.when(both, normalize_transcript("text_pred")).alias("hyp_norm"))
    ok = F.col("ref_norm").isNotNull() & (F.col("ref_norm") != "")
    ref_w, hyp_w = split_spaces("ref_norm"), split_spaces("hyp_norm")
    s = d.select("model", "_missing", ok.cast("long").alias("_ok"),
                 F.when(ok, F.size(ref_w)).cast("long").alias("n_words"),
                 F.when(ok, token_edit_distance(ref_w, hyp_w)).cast("long").alias("word_ed"),
                 F.when(ok, F.length("ref_norm")).cast("long").alias("n_chars"),
                 F.when(ok, char_edit_distance("ref_norm", "hyp_norm")).cast("long").alias("char_ed"))
    g = s.groupBy("model").agg(F.sum("_ok").alias("segments"), F.sum("_missing").alias("unscored"),
                               F.sum("n_words").alias("words"), F.sum("word_ed").alias("edits"),
                               F.sum("n_chars").alias("chars"), F.sum("char_ed").alias("char_edits"))
    return g.select("model", F.col("segments").cast("long").alias("segments"),
                    F.col("unscored").cast("long").alias("unscored"),
                    (F.col("edits") / F.col("words")).alias("wer"),
                    (F.col("char_edits") / F.col("chars")).alias("cer"))


def word_confusions(scored: DataFrame) -> DataFrame:
    """Per model and pair of differing words, how often one came out as the
    other; a lost word has hyp_word '', an added one ref_word ''."""
    from ..functions.alignment import word_differences
    pairs = scored.select("model", F.explode(word_differences("ref_norm", "hyp_norm")).alias("d"))
    return pairs.groupBy("model", "d.ref_word", "d.hyp_word").agg(F.count(F.lit(1)).alias("n"))


def consensus_transcripts(latest: DataFrame) -> DataFrame:
    """Per segment the transcript that is nearest to those of all other models.

    ``distance`` sums its word edits to the others, on normalised words; ties go to the
    first model name.  ``decoded_at`` is the newest of the transcripts compared.  A
    segment has one transcript a model, so each segment is compared within its row."""
    words = split_spaces(normalize_transcript("hypothesis"))
    said = F.struct("model", "talk_id", "hypothesis", words.alias("words"))
    g = (latest.filter(F.col("hypothesis").isNotNull()).groupBy("segment_id")
         .agg(F.collect_list(said).alias("said"), F.max("decoded_at").alias("decoded_at")))

    def total(x):
        return F.aggregate("said", F.lit(0).cast("long"), lambda n, y: n + token_edit_distance(x["words"], y["words"]))

    ranked = F.transform("said", lambda x: F.struct(total(x).alias("distance"), x["model"].alias("model"),
                                                    x["hypothesis"].alias("hypothesis"), x["talk_id"].alias("talk_id")))
    return (g.select("segment_id", "decoded_at", F.size("said").alias("candidates"), F.array_min(ranked).alias("best"))
            .select("segment_id", "candidates", "best.model", py_strip("best.hypothesis").alias("text_pred"),
                    "best.distance", "best.talk_id", "decoded_at"))
