"""Subword and batch jobs: encode, decode, model-ready pairs, batches and
samples of the bitext."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batching as bt
from ..operators import sampling as sp
from ..operators import subwords as sw
from ..sources.tables import Corpus
from . import index as pix

SEED = 42


def encode_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Bitext sentences as subword ids of their language's vocabulary."""
    return sw.encode_subwords(pix.bitext_long(spark, folder), Corpus(spark, folder).subword_vocab)


def decode_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids back to text."""
    return sw.decode_subwords(encode_subwords(spark, folder), Corpus(spark, folder).subword_vocab)


def tokenize_pairs(spark: SparkSession, folder: str, max_len: int = 128) -> DataFrame:
    """Model-ready id pairs with start/end markers, cut to max_len."""
    return sw.tokenize_pairs(encode_subwords(spark, folder), max_len)


def batched(spark: SparkSession, folder: str, size: int = 32, seed: int = SEED) -> DataFrame:
    return bt.assign_batches(tokenize_pairs(spark, folder), size, seed)


def assign_batches(spark: SparkSession, folder: str, size: int = 32, seed: int = SEED) -> DataFrame:
    """Batch ids of 32 pairs: training shuffled with a seed, the rest in order."""
    return batched(spark, folder, size, seed).select("split", "lang", "segment_id", "batch_id")


def pad_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rectangular batches: src and tgt right-padded with 0."""
    return bt.pad_batches(batched(spark, folder))


def clean_predictions_for_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Label arrays with ignore markers turned back into reference text."""
    labels = bt.to_labels(pad_batches(spark, folder))
    return sw.clean_predictions_for_scoring(labels, Corpus(spark, folder).subword_vocab)


def sample_bitext(spark: SparkSession, folder: str, frac: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly round(frac·n) pairs per split and language, repeatable."""
    return sp.sample_fraction(pix.bitext_long(spark, folder), ["split", "lang"], frac, seed)


def shuffle_take_bitext(spark: SparkSession, folder: str, frac: float = 0.1, seed: int = SEED) -> DataFrame:
    """Seeded shuffle per split and language, first floor(frac·n) pairs with their order."""
    return sp.sample_fraction(pix.bitext_long(spark, folder), ["split", "lang"], frac, seed,
                              rounding="floor", order_col="order")


def tokenize_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the tokenized pairs partitioned by split and language."""
    from ..sources.writers import write_table
    write_table(tokenize_pairs(spark, folder), out, ["split", "lang"])
    return spark.read.parquet(out)


def train_subword_vocab(spark: SparkSession, folder: str, vocab_size: int = 8000,
                        merges_per_round: int = 128) -> DataFrame:
    """A byte-pair vocabulary per language (fr, en, es, pt) learned from the
    training split of the master index only; ids 0–3 are the special pieces."""
    from ..operators.subword_training import train_bpe
    m = pix.master(spark, folder).filter(F.col("split") == "train")
    stack = ", ".join(f"'{l}', text_{l}" for l in ("fr", "en", "es", "pt"))
    texts = m.select(F.expr(f"stack(4, {stack}) as (lang, text)")).filter(F.col("text").isNotNull())
    return train_bpe(texts, vocab_size, merges_per_round)
