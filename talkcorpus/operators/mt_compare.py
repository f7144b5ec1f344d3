"""Does one translation system beat another, or is the difference in BLEU chance?

Test sets of the same size are drawn at random with replacement from the rows that
both systems translated (the bootstrap), and both are scored on each draw.  BLEU
needs only sums over rows, so a draw is how often each row counts.  The rows are
dealt into blocks: each block works out by itself how many rows of every draw fall to
it, adds up its share, and the shares are summed.  No task holds more than a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mt_eval import BLEU_ORDERS, bleu_from_sums, bleu_stats
from .ordering import number_by_range
from ..functions.text import py_strip

DRAWS = 2000
BLOCK = 2048
SUMS = ["c", "r"] + [f"{k}{n}" for n in range(1, BLEU_ORDERS + 1) for k in "mt"]
PAIR = ["lang", "system_a", "system_b"]


def share_of_block(rows: int, block: int, draws: int, size: int = BLOCK) -> np.ndarray:
    """How many of the ``rows`` rows of each draw fall to one block of ``size`` rows.

    The set is halved again and again down to the block, and a binomial says how many
    rows go to each half.  Its seed is the half, so all blocks see the same numbers
    and their shares add up to ``rows``."""
    low, high, share = 0, -(-rows // size), np.full(draws, rows)
    while high - low > 1:
        middle = (low + high) // 2
        part = (middle - low) * size / (min(high * size, rows) - low * size)
        left = np.random.default_rng([rows, low, high]).binomial(share, part)
        low, high, share = (low, middle, left) if block < middle else (middle, high, share - left)
    return share


def system_pairs(bitext: DataFrame, latest: DataFrame) -> DataFrame:
    """(lang, system_a, system_b, segment_id, sums): each bitext row with every two systems
    that translated it, and the BLEU counts of both.  A row's systems are few."""
    said = (latest.filter(F.col("prediction").isNotNull()).groupBy("segment_id", F.col("tgt_lang").alias("lang"))
            .agg(F.array_sort(F.collect_list(F.struct("system", py_strip("prediction").alias("hyp")))).alias("said")))

    def counts(x, ref):
        b = bleu_stats(x["hyp"], ref)
        return F.struct(x["system"].alias("system"), b.alias("b"))

    def flat(b):
        return F.concat(F.array(b["hyp_len"], b["ref_len"]), F.flatten(F.transform(b["orders"], lambda o: F.array(o["matches"], o["hyp_total"]))))

    scored = bitext.join(said.hint("shuffle_merge"), ["segment_id", "lang"]).filter(F.size("said") > 1).select(
        "lang", "segment_id", F.transform("said", lambda x: counts(x, F.col("text_tgt"))).alias("s"))
    scored = scored.select("lang", "segment_id", F.transform("s", lambda x: F.struct(x["system"].alias("system"), flat(x["b"]).alias("sums"))).alias("s"))
    both = F.flatten(F.transform("s", lambda a: F.transform(F.filter("s", lambda b: b["system"] > a["system"]), lambda b: F.struct(
        a["system"].alias("system_a"), b["system"].alias("system_b"), F.concat(a["sums"], b["sums"]).alias("sums")))))
    return scored.select("lang", "segment_id", F.explode(both).alias("p")).select("lang", "p.system_a", "p.system_b", "segment_id", "p.sums")


def compare_systems(bitext: DataFrame, latest: DataFrame, draws: int = DRAWS, block: int = BLOCK) -> DataFrame:
    """Per language and two systems: BLEU of both over the rows that both translated, the
    probability that ``system_b`` scores higher on a set drawn from these rows, and
    the bounds that hold 95 % of the differences.  The same rows give the same numbers."""
    ranked = number_by_range(system_pairs(bitext, latest), PAIR, ["segment_id", "sums"])
    rows = ranked.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))
    names = [f"{s}_{n}" for s in "ab" for n in SUMS]

    def add_up(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        *_, total, number = key
        counts = np.stack(pdf["sums"].to_numpy()).astype(np.float64)
        share = share_of_block(int(total), int(number), draws, block)
        seed = np.random.default_rng([int(total), int(number)])
        times = seed.multinomial(share, np.full(len(counts), 1 / len(counts)))
        # Draw 0 is the set itself: every row once.
        sums = np.concatenate([counts.sum(axis=0, keepdims=True), times @ counts]).round().astype(np.int64)
        out = pd.DataFrame(sums, columns=names)
        for i, name in enumerate([*PAIR, "rows"]):
            out.insert(i, name, key[i])
        return out.assign(draw=range(draws + 1))

    shares = (ranked.join(rows, PAIR).withColumn("block", F.floor(F.col("rank") / block))
              .groupBy(*PAIR, "rows", "block")
              .applyInPandas(add_up, "lang string, system_a string, system_b string, rows long, "
                             + ", ".join(f"{n} long" for n in names) + ", draw int"))
    drawn = shares.groupBy(*PAIR, "rows", "draw").agg(*[F.sum(n).alias(n) for n in names])
    scores = drawn.select(*PAIR, "rows", "draw", bleu_from_sums("a_").alias("a"), bleu_from_sums("b_").alias("b"))
    whole, diff = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("b") - F.col("a"))
    return (scores.withColumn("diff", diff).groupBy(*PAIR, "rows")
            .agg(F.max(F.when(whole, F.col("a"))).alias("bleu_a"), F.max(F.when(whole, F.col("b"))).alias("bleu_b"),
                 F.avg((F.col("diff") > 0).cast("double")).alias("p_b_better"),
                 F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY diff)").alias("diff_low"),
                 F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY diff)").alias("diff_high"))
            .select(*PAIR, "rows", "bleu_a", "bleu_b", "p_b_better", "diff_low", "diff_high"))
