"""Training-run jobs over the epoch log and the decoder score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import training as tr
from ..sources.tables import Corpus
from . import index as pix


def effective_train_log(spark: SparkSession, folder: str) -> DataFrame:
    """One logged row per run and epoch, the one logged last."""
    return tr.effective_train_log(Corpus(spark, folder).train_log)


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Per run the epoch whose weights were kept (lowest validation loss)."""
    return tr.best_epoch(effective_train_log(spark, folder))


def best_epoch_by_bleu(spark: SparkSession, folder: str) -> DataFrame:
    """Per run the epoch with the highest validation BLEU."""
    return tr.best_epoch_by_bleu(effective_train_log(spark, folder))


def running_best(spark: SparkSession, folder: str) -> DataFrame:
    """Epochs at which the validation loss improved on all earlier ones."""
    return tr.running_best(effective_train_log(spark, folder))


def perplexity_by_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation perplexity per run and epoch."""
    return tr.perplexity_by_epoch(effective_train_log(spark, folder))


def sequence_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Validation cross-entropy per run and epoch from decoder scores."""
    return tr.sequence_loss(Corpus(spark, folder).token_scores)


def evaluate_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Loss, perplexity and translation scores of every logged epoch."""
    c = Corpus(spark, folder)
    return tr.evaluate_epochs(c.token_scores, c.subword_vocab)


def evaluate_epochs_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the epoch report to ``out`` and return it."""
    from ..sources.writers import write_table
    write_table(evaluate_epochs(spark, folder), out)
    return spark.read.parquet(out)


def token_argmax(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy prediction per target position."""
    return tr.token_argmax(Corpus(spark, folder).token_scores)


def batch_count(spark: SparkSession, folder: str, size: int = 32) -> DataFrame:
    """Training batches of ``size`` per split and language."""
    g = pix.bitext_long(spark, folder).groupBy("split", "lang").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("split", "lang", "rows", F.ceil(F.col("rows") / size).cast("long").alias("batches"))


# Reference SQL (DuckDB) for the jobs above; NaN never counts as a loss.
REFERENCE_SQL_QUERIES = ("effective_train_log", "best_epoch", "best_epoch_by_bleu", "running_best",
                         "perplexity_by_epoch", "sequence_loss", "token_argmax", "batch_count")

_EFFECTIVE_CTE = """
eff AS (
  SELECT run_id, system, epoch, train_loss, valid_loss, bleu, chrf, meteor, logged_at
  FROM (SELECT DISTINCT run_id, system, epoch, train_loss, valid_loss, bleu, chrf, meteor, logged_at
        FROM train_log)
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, valid_loss IS NULL,
                             valid_loss, system, train_loss, bleu, chrf, meteor) = 1),
eff2 AS (
  SELECT *, CASE WHEN NOT isnan(valid_loss) THEN valid_loss END AS vl,
         CASE WHEN NOT isnan(bleu) THEN bleu END AS vb FROM eff)"""

EFFECTIVE_TRAIN_LOG_SQL = f"WITH {_EFFECTIVE_CTE}\nSELECT * FROM eff"

BEST_EPOCH_SQL = f"""WITH {_EFFECTIVE_CTE},
m AS (SELECT run_id, min(vl) AS mv FROM eff2 GROUP BY run_id)
SELECT run_id, min(system) AS system, CAST(count(*) AS INTEGER) AS epochs,
       CAST(min(CASE WHEN vl = mv THEN epoch END) AS INTEGER) AS best_epoch, mv AS best_valid_loss
FROM eff2 JOIN m USING (run_id) GROUP BY run_id, mv"""

BEST_EPOCH_BY_BLEU_SQL = f"""WITH {_EFFECTIVE_CTE},
m AS (SELECT run_id, max(vb) AS mb FROM eff2 GROUP BY run_id)
SELECT run_id, CAST(min(CASE WHEN vb = mb THEN epoch END) AS INTEGER) AS best_epoch, mb AS best_bleu
FROM eff2 JOIN m USING (run_id) GROUP BY run_id, mb"""

RUNNING_BEST_SQL = f"""WITH {_EFFECTIVE_CTE},
w AS (
  SELECT run_id, epoch, valid_loss, vl,
         min(vl) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         min(vl) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
  FROM eff2)
SELECT run_id, epoch, valid_loss,
       coalesce(vl IS NOT NULL AND (before IS NULL OR vl < before), false) AS improved, so_far AS best_so_far
FROM w"""

PERPLEXITY_BY_EPOCH_SQL = f"""WITH {_EFFECTIVE_CTE}
SELECT run_id, epoch,
       CASE WHEN isnan(train_loss) THEN 'NaN'::DOUBLE ELSE exp(least(train_loss, 100)) END AS train_ppl,
       CASE WHEN isnan(valid_loss) THEN 'NaN'::DOUBLE ELSE exp(least(valid_loss, 100)) END AS valid_ppl
FROM eff"""

SEQUENCE_LOSS_SQL = """
WITH d AS (
  SELECT run_id, epoch, batch_no, target, list_transform(scores, lambda x: CAST(x AS DOUBLE)) AS s
  FROM token_scores WHERE pos > 0 AND target <> 0),
m AS (SELECT *, list_max(s) AS mx FROM d),
t AS (SELECT run_id, epoch, batch_no,
             mx + ln(list_sum(list_transform(s, lambda x: exp(x - mx)))) - s[target + 1] AS loss FROM m),
b AS (SELECT run_id, epoch, batch_no, sum(loss) AS sl, count(*) AS n FROM t GROUP BY ALL)
SELECT run_id, epoch, count(*) AS batches, CAST(sum(n) AS BIGINT) AS tokens, avg(sl / n) AS loss,
       sum(sl) / sum(n) AS token_loss
FROM b GROUP BY ALL"""

TOKEN_ARGMAX_SQL = """
SELECT run_id, epoch, batch_no, seq_no, pos, target,
       CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS pred
FROM token_scores"""

BATCH_COUNT_SQL = f"""WITH {pix.LINES_SQL_CTE}
SELECT split, lang, count(*) AS rows, CAST(ceil(count(*) / 32) AS BIGINT) AS batches FROM bitext GROUP BY ALL"""
