"""Training-run tables: resolve restarted runs, best epochs, running best,
perplexity, validation loss from decoder scores and greedy predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import PAD, argmax_index
from ..functions.numbers import nan_to_null, perplexity
from .latest import latest_per_key

TRAIN_LOG_COLUMNS = ["run_id", "system", "epoch", "train_loss", "valid_loss", "bleu", "chrf",
                     "meteor", "logged_at"]


def effective_train_log(log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the one logged last."""
    return latest_per_key(log.select(*TRAIN_LOG_COLUMNS), ["run_id", "epoch"], "logged_at",
                          "valid_loss").select(*TRAIN_LOG_COLUMNS)


def best_epoch(eff: DataFrame) -> DataFrame:
    """First epoch with the strictly lowest validation loss (NaN never counts)."""
    loss = nan_to_null("valid_loss")
    return eff.groupBy("run_id").agg(
        F.min("system").alias("system"), F.count(F.lit(1)).cast("int").alias("epochs"),
        F.min_by("epoch", F.when(loss.isNotNull(), F.struct(loss, F.col("epoch")))).alias("best_epoch"),
        F.min(loss).alias("best_valid_loss"))


def best_epoch_by_bleu(eff: DataFrame) -> DataFrame:
    """Epoch with the highest BLEU, earliest on ties; null when a run has none."""
    bleu = nan_to_null("bleu")
    return eff.groupBy("run_id").agg(
        F.min_by("epoch", F.when(bleu.isNotNull(), F.struct(-bleu, F.col("epoch")))).alias("best_epoch"),
        F.max(bleu).alias("best_bleu"))


def running_best(eff: DataFrame) -> DataFrame:
    """Epochs whose validation loss beats every earlier one (checkpoint saves)."""
    loss = nan_to_null("valid_loss")
    w = Window.partitionBy("run_id").orderBy("epoch")
    earlier = F.min(loss).over(w.rowsBetween(Window.unboundedPreceding, -1))
    so_far = F.min(loss).over(w.rowsBetween(Window.unboundedPreceding, 0))
    improved = loss.isNotNull() & (earlier.isNull() | (loss < earlier))
    return eff.select("run_id", "epoch", "valid_loss", F.coalesce(improved, F.lit(False)).alias("improved"),
                      so_far.alias("best_so_far"))


def perplexity_by_epoch(eff: DataFrame) -> DataFrame:
    return eff.select("run_id", "epoch", perplexity("train_loss").alias("train_ppl"),
                      perplexity("valid_loss").alias("valid_ppl"))


def token_losses(scores: DataFrame) -> DataFrame:
    """Cross-entropy of each counted target position (pos > 0, not padding):
    logsumexp(scores) − scores[target], in double precision."""
    s = F.transform("scores", lambda x: x.cast("double"))
    mx = F.array_max(s)
    lse = mx + F.log(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - mx)))
    return (scores.filter((F.col("pos") > 0) & (F.col("target") != PAD))
            .select("run_id", "epoch", "batch_no", (lse - F.get(s, F.col("target"))).alias("loss")))


def sequence_loss(scores: DataFrame) -> DataFrame:
    """Mean token loss per batch, then the unweighted mean over batches; the
    token-weighted mean is given as ``token_loss``."""
    batches = token_losses(scores).groupBy("run_id", "epoch", "batch_no").agg(
        F.sum("loss").alias("_s"), F.count("loss").alias("_n"))
    return batches.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("_n").alias("tokens"),
        F.avg(F.col("_s") / F.col("_n")).alias("loss"),
        (F.sum("_s") / F.sum("_n")).alias("token_loss"))


def token_argmax(scores: DataFrame) -> DataFrame:
    return scores.select("run_id", "epoch", "batch_no", "seq_no", "pos", "target",
                         argmax_index("scores").alias("pred"))


def greedy_texts(scores: DataFrame, decode, lang: str) -> DataFrame:
    """(run_id, epoch, hyp, ref): each sequence's best and reference ids after
    the start position, as text."""
    at = F.struct("pos", argmax_index("scores").alias("pred"), "target")
    seqs = (scores.groupBy("run_id", "epoch", "batch_no", "seq_no")
            .agg(F.array_sort(F.collect_list(F.when(F.col("pos") > 0, at))).alias("s")))
    return seqs.select("run_id", "epoch", decode("s.pred", F.lit(lang)).alias("hyp"),
                       decode("s.target", F.lit(lang)).alias("ref"))


def evaluate_epochs(scores: DataFrame, vocab: DataFrame, lang: str = "en") -> DataFrame:
    """Per run and epoch: sequences, loss, perplexity, and BLEU, chrF and METEOR
    of the greedy translations."""
    from .mt_eval import mt_scores
    from .subwords import decoder
    quality = mt_scores(greedy_texts(scores, decoder(vocab), lang), ["run_id", "epoch"])
    loss = sequence_loss(scores).select("run_id", "epoch", "loss")
    return quality.join(loss, ["run_id", "epoch"], "left").select(
        "run_id", "epoch", F.col("rows").alias("sequences"), "loss",
        F.when(F.col("loss").isNotNull(), F.exp(F.least("loss", F.lit(100.0)))).alias("ppl"), "bleu", "chrf", "meteor")
