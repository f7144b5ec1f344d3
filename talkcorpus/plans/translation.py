"""Translation jobs: latest system outputs, evaluation pairs, n-gram counts
and the corpus scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_or_null
from ..operators import latest as lt
from ..operators import mt_eval as mt
from ..operators import pair_fit
from ..operators.latest import latest_hypotheses
from ..operators.mt_compare import compare_systems
from ..operators.predict import predict_column
from ..session import scratch_path
from ..sources.tables import Corpus
from ..sources.writers import write_table
from . import index as pix


def latest_mt_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """One translation per segment, language and system: the latest."""
    return lt.latest_mt_outputs(Corpus(spark, folder).mt_outputs)


def mt_eval_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """System translations joined to their source and reference sentences."""
    return mt.mt_eval_pairs(pix.bitext_long(spark, folder), latest_mt_outputs(spark, folder))


def ngram_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped word n-gram matches and totals per sentence, orders 1–4."""
    return mt.ngram_match_counts(mt_eval_pairs(spark, folder))


def char_ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped character n-gram matches and totals per sentence, orders 1–6."""
    return mt.char_ngram_counts(mt_eval_pairs(spark, folder))


def corpus_bleu_by_system(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus BLEU-4 per split, language and system."""
    return mt.corpus_bleu(mt_eval_pairs(spark, folder))


def corpus_chrf_by_system(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus chrF per split, language and system."""
    return mt.corpus_chrf(mt_eval_pairs(spark, folder))


def meteor_exact_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean exact-match METEOR ×100 per split, language and system."""
    return mt.mean_meteor(mt_eval_pairs(spark, folder))


def meteor_with_word_classes(spark: SparkSession, folder: str, classes: DataFrame) -> DataFrame:
    """Mean METEOR ×100 that also matches words of a common class (word, class)."""
    return mt.mean_meteor_with_classes(mt_eval_pairs(spark, folder), classes)


def bleu_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split BLEU for all, short and long sources per language and system."""
    return mt.bleu_by_length(mt_eval_pairs(spark, folder))


def mt_scores(spark: SparkSession, folder: str) -> DataFrame:
    """BLEU, chrF and METEOR in one row per split, language and system."""
    return mt.mt_scores(mt_eval_pairs(spark, folder))


def compare_mt_systems(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Per language and two systems: is the difference in BLEU on a split more than chance?"""
    bitext = pix.bitext_long(spark, folder).filter(F.col("split") == split)
    return compare_systems(bitext, latest_mt_outputs(spark, folder))


def compare_mt_systems_job(spark: SparkSession, folder: str, out: str, split: str = "test") -> DataFrame:
    """Write the comparison of all systems to ``out`` and return it."""
    write_table(compare_mt_systems(spark, folder, split), out)
    return spark.read.parquet(out)


def translate_transcripts(bitext: DataFrame, latest: DataFrame, make_model) -> DataFrame:
    """Each bitext row with each recogniser's transcript of it, both translated:
    (model, split, lang, segment_id, text_tgt, from_text, from_speech).

    ``make_model()`` builds the translator; it takes a list of (``text``, ``lang``)
    records and returns a text for each.  Segments without a transcript drop out; a
    true text is translated once, however many recognisers there are."""
    def translated(df: DataFrame, text: str, out: str) -> DataFrame:
        asked = df.withColumn("_asked", F.struct(F.col(text).alias("text"), "lang"))
        return predict_column(asked, "_asked", out, make_model).drop("_asked", text).fillna("", [out])

    heard = latest.select("segment_id", "model", strip_or_null("hypothesis").alias("heard")).filter(F.col("heard").isNotNull())
    known = bitext.join(heard.select("segment_id").distinct(), "segment_id", "left_semi")
    both = translated(known, "text_src", "from_text").join(heard.hint("shuffle_merge"), "segment_id")
    return translated(both, "heard", "from_speech").select(
        "model", "split", "lang", "segment_id", "text_tgt", "from_text", "from_speech")


def speech_translation_scores(translated: DataFrame) -> DataFrame:
    """Per model, split and language: BLEU of translations of the true texts and of the
    transcripts, and BLEU of the second against the first."""
    by = ["model", "split", "lang"]
    kinds = {"bleu_text": ("from_text", "text_tgt"), "bleu_speech": ("from_speech", "text_tgt"), "agreement": ("from_speech", "from_text")}
    sides = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(h).alias("hyp"), F.col(r).alias("ref")) for k, (h, r) in kinds.items()])
    scores = mt.corpus_bleu(translated.select(*by, F.inline_outer(sides)), [*by, "kind"])
    return scores.groupBy(*by).agg(F.max("rows").alias("rows"), *[F.max(F.when(F.col("kind") == k, F.col("bleu"))).alias(k) for k in kinds])


def translate_transcripts_job(spark: SparkSession, folder: str, out: str, make_model) -> DataFrame:
    """Write the translated transcripts (by model and language) and the report of what
    recognition errors cost below ``out``; return the report."""
    rows = translate_transcripts(pix.bitext_long(spark, folder), latest_hypotheses(Corpus(spark, folder).asr_hypotheses), make_model)
    write_table(rows, f"{out}/translated_transcripts", ["model", "lang"])
    stored = spark.read.schema(rows.schema).parquet(f"{out}/translated_transcripts")
    write_table(speech_translation_scores(stored), f"{out}/speech_translation_scores")
    return spark.read.parquet(f"{out}/speech_translation_scores")


def score_sentence_pairs_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the word translations learned from the bitext to ``out``, by language, and
    return each sentence pair with how well it fits them."""
    pairs = pair_fit.numbered_pairs(pix.bitext_long(spark, folder))
    learned = pair_fit.learn_word_translations(pairs)
    write_table(learned, out, ["lang"])
    return pair_fit.score_pairs(pairs, spark.read.schema(learned.schema).parquet(out))


def score_sentence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each sentence pair with how well it fits the others: low scores mark lines that slipped."""
    return score_sentence_pairs_job(spark, folder, scratch_path(spark, "word-translations"))


def mt_scores_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the scored translation table and the score report under ``out``."""
    pairs = mt_eval_pairs(spark, folder)
    write_table(mt.with_bleu_stats(pairs).withColumn("meteor", mt.meteor_exact("hyp", "ref")),
                f"{out}/scored_translations", ["lang", "system"])
    report = mt.mt_scores(pairs)
    write_table(report, f"{out}/mt_scores")
    return spark.read.parquet(f"{out}/mt_scores")


# Reference SQL (DuckDB): latest output per key, ties decided as the job does.
REFERENCE_SQL_QUERIES = ("latest_mt_outputs",)

LATEST_MT_OUTPUTS_SQL = """
SELECT segment_id, tgt_lang, system, prediction, produced_at
FROM (SELECT DISTINCT segment_id, tgt_lang, system, prediction, produced_at FROM mt_outputs)
QUALIFY row_number() OVER (PARTITION BY segment_id, tgt_lang, system
                           ORDER BY produced_at DESC, prediction IS NULL, prediction) = 1"""


def translate_bitext(spark: SparkSession, folder: str, make_model, split: str | None = None) -> DataFrame:
    """Every bitext source sentence (optionally of one split) run through the
    model built by ``make_model()``; ``prediction`` is the stripped output."""
    bitext = pix.bitext_long(spark, folder)
    if split is not None:
        bitext = bitext.filter(F.col("split") == split)
    return predict_column(bitext.select("split", "lang", "segment_id", "text_src"),
                          "text_src", "prediction", make_model)


def translate_bitext_job(spark: SparkSession, folder: str, out: str, make_model,
                         split: str | None = None) -> None:
    """Store the model output per language (one folder per ``lang``)."""
    write_table(translate_bitext(spark, folder, make_model, split), out, ["lang"])
