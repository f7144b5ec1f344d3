"""Plan checks: the scoring and metric plans run no Python, aggregate with a
partial (map-side) step, and never gather rows into a single partition; the
index scans receive the pair filter."""

from __future__ import annotations

from datetime import datetime

import pytest

from talkcorpus.operators.latest import latest_hypotheses
from talkcorpus.plans import asr, index, translation
from talkcorpus.schemas import ASR_HYPOTHESES


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [asr.score_segments, asr.corpus_wer_by_split, asr.corpus_cer_by_split,
                                 asr.error_categories, translation.corpus_bleu_by_system,
                                 translation.corpus_chrf_by_system, translation.mt_scores])
def test_no_python_and_no_single_partition(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_corpus_rates_aggregate_partially(spark, sf0001):
    plan = physical(asr.corpus_wer_by_split(spark, sf0001))
    assert "partial_sum" in plan


def test_latest_rows_are_chosen_before_and_after_the_shuffle(spark):
    """One row per key and task is shuffled, with each of its columns once."""
    hyps = spark.createDataFrame([], ASR_HYPOTHESES)
    plan = physical(latest_hypotheses(hyps))
    before = plan[plan.index("Exchange hashpartitioning(segment_id"):]
    assert "Partial" in before and "WindowGroupLimit" in before
    assert "named_struct" not in plan and "Aggregate" not in plan


def test_scoring_shuffles_each_transcript_once(spark, sf0001):
    plan = physical(asr.score_segments(spark, sf0001))
    assert "WindowGroupLimit" in plan and "min_by" not in plan


def test_latest_row_with_nulls_and_repeats(spark):
    def day(n):
        return datetime(2026, 1, n)

    columns = "segment_id string, model string, talk_id string, hypothesis string, decoded_at timestamp"
    rows = [("s1", "m", "t", "old", day(1)), ("s1", "m", "t", None, day(2)), ("s1", "m", "t", "b", day(2)), ("s1", "m", "t", "a", day(2)),
            ("s1", "m", "r", "a", day(2)), ("s1", "m", None, "a", day(2)), (None, "m", "t", "x", day(1)), (None, "m", "t", "y", day(3)),
            ("s2", "m", "t", "x", day(3)), ("s2", "m", "t", "z", None), ("s3", "m", "t", "x", day(1)), ("s3", "m", "t", None, day(2)),
            ("s4", None, "t", "", day(1)), ("s4", None, "t", "", day(1))]
    got = {tuple(r) for r in latest_hypotheses(spark.createDataFrame(rows, columns)).collect()}
    assert got == {("s1", "m", None, "a", day(2)), (None, "m", "t", "y", day(3)), ("s2", "m", "t", "z", None),
                   ("s3", "m", "t", None, day(2)), ("s4", None, "t", "", day(1))}


def test_scan_pushes_pair_filter(spark, sf0001):
    assert "StringStartsWith(member,fr-fr/)" in physical(index.asr_index(spark, sf0001))


def test_load_splits_and_write_clips(spark, tmp_path):
    from talkcorpus.sources.tables import load_splits
    a, b = tmp_path / "a", tmp_path / "b"
    spark.createDataFrame([("s1", "x")], "segment_id string, text string").write.parquet(str(a))
    spark.createDataFrame([("s2", "y")], "segment_id string, text string").write.parquet(str(b))
    got = sorted(map(tuple, load_splits(spark, {"train": str(a), "valid": str(b)}).collect()))
    assert got == [("s1", "x", "train"), ("s2", "y", "valid")]
