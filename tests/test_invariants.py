"""Invariants on the real tables: exact and partition-independent samples,
rectangular batches, streaming results equal to the batch results, ties in
best-epoch choice and the rollup total."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from talkcorpus.operators import batching as bt
from talkcorpus.operators import sampling as sp
from talkcorpus.operators import training as tr
from talkcorpus.plans import asr, index, streaming, subwords


def test_sample_is_exact_and_partition_independent(spark, sf001):
    bitext = index.bitext_long(spark, sf001).cache()
    a = sp.sample_fraction(bitext, ["split", "lang"], 0.2, 42)
    b = sp.sample_fraction(bitext.repartition(5, "segment_id"), ["split", "lang"], 0.2, 42)
    assert sorted(map(tuple, a.select("segment_id", "lang").collect())) == \
        sorted(map(tuple, b.select("segment_id", "lang").collect()))
    sizes = {(r["split"], r["lang"]): r["count"] for r in bitext.groupBy("split", "lang").count().collect()}
    got = {(r["split"], r["lang"]): r["count"] for r in a.groupBy("split", "lang").count().collect()}
    assert got == {k: int(n * 0.2 + 0.5) for k, n in sizes.items() if int(n * 0.2 + 0.5) > 0}
    n = sp.sample_n(bitext, 7, 1)
    assert n.count() == 7


def test_batches_are_rectangular_and_bounded(spark, sf001):
    padded = subwords.pad_batches(spark, sf001).cache()
    widths = padded.groupBy("split", "lang", "batch_id").agg(
        F.countDistinct(F.size("src_pad")).alias("ws"), F.countDistinct(F.size("tgt_pad")).alias("wt"),
        F.count(F.lit(1)).alias("n"))
    assert widths.filter((F.col("ws") != 1) | (F.col("wt") != 1) | (F.col("n") > 32)).count() == 0
    assert padded.count() == index.bitext_long(spark, sf001).count()


def test_streaming_wer_equals_batch(spark, sf0001):
    batch = {r["model"]: (r["segments"], r["wer"]) for r in asr.wer_by_model(spark, sf0001).collect()}
    stream = {r["model"]: (r["segments"], r["wer"]) for r in streaming.streaming_asr_wer(spark, sf0001).collect()}
    assert stream.keys() == batch.keys()
    for m in batch:
        assert stream[m][0] == batch[m][0] and stream[m][1] == pytest.approx(batch[m][1], rel=1e-12)


def test_best_epoch_ties_and_nan(spark):
    log = spark.createDataFrame(
        [(1, "s", 1, 1.0, 0.5, 10.0), (1, "s", 2, 1.0, 0.4, 12.0), (1, "s", 3, 1.0, 0.4, 12.0),
         (2, "s", 1, 1.0, float("nan"), None), (2, "s", 2, 1.0, float("nan"), None)],
        "run_id bigint, system string, epoch int, train_loss double, valid_loss double, bleu double")
    best = {r["run_id"]: (r["best_epoch"], r["best_valid_loss"]) for r in tr.best_epoch(log).collect()}
    assert best == {1: (2, 0.4), 2: (None, None)}
    by_bleu = {r["run_id"]: r["best_epoch"] for r in tr.best_epoch_by_bleu(log).collect()}
    assert by_bleu == {1: 2, 2: None}
    flags = {(r["run_id"], r["epoch"]): r["improved"] for r in tr.running_best(log).collect()}
    assert flags == {(1, 1): True, (1, 2): True, (1, 3): False, (2, 1): False, (2, 2): False}


def test_audio_volume_total_is_sum(spark, sf001):
    rows = {r["label"]: r for r in index.audio_volume(spark, sf001).collect()}
    parts = [r for k, r in rows.items() if k != "TOTAL"]
    assert rows["TOTAL"]["segments"] == sum(r["segments"] for r in parts)
    assert rows["TOTAL"]["hours"] == pytest.approx(sum(r["hours"] for r in parts))


def test_one_pass_evaluation_equals_scored_reports(spark, sf001):
    from talkcorpus.operators import asr_eval as ae
    attached = asr.attach_predictions(spark, sf001)
    two_pass = ae.evaluate_asr(attached, ae.score_segments(ae.normalize_transcripts(attached)))
    assert sorted(map(tuple, asr.evaluate_asr(spark, sf001).collect())) == sorted(map(tuple, two_pass.collect()))
    by_model = {r["model"]: (r["segments"], r["wer"], r["cer"]) for r in asr.wer_by_model(spark, sf001).collect()}
    assert {r["model"]: (r["segments"], r["wer"], r["cer"]) for r in asr.evaluate_asr(spark, sf001).collect()} == by_model


def test_streaming_restart_counts_nothing_twice(spark, sf0001, tmp_path):
    store, ckpt = str(tmp_path / "results"), str(tmp_path / "checkpoint")
    first = sorted(map(tuple, streaming.streaming_asr_wer(spark, sf0001, store, ckpt).collect()))
    again = sorted(map(tuple, streaming.streaming_asr_wer(spark, sf0001, store, ckpt).collect()))
    assert first == again
    latest = streaming.streaming_latest_hypotheses(spark, sf0001, str(tmp_path / "latest"), str(tmp_path / "ck2"))
    assert latest.count() == latest.select("segment_id", "model").distinct().count()
    assert latest.count() == asr.latest_hypotheses(spark, sf0001).count()


def folder_of_parts(spark, folder, out):
    """A copy of a corpus folder whose recogniser rows lie in several part files."""
    out.mkdir()
    for name in ("segment_lines", "text_lines"):
        shutil.copyfile(f"{folder}/{name}.parquet", out / f"{name}.parquet")
    spark.read.parquet(f"{folder}/asr_hypotheses.parquet").repartition(3).write.parquet(f"{out}/asr_hypotheses.parquet")
    return str(out)


def test_streaming_wer_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    parts = folder_of_parts(spark, sf0001, tmp_path / "corpus")
    assert sorted(map(tuple, streaming.streaming_asr_wer(spark, parts).collect())) == \
        sorted((r["model"], r["segments"], pytest.approx(r["wer"])) for r in asr.wer_by_model(spark, sf0001).collect())


def test_streaming_results_read_a_table_of_part_files(spark, sf0001, tmp_path):
    parts = folder_of_parts(spark, sf0001, tmp_path / "corpus")
    assert sorted(map(str, streaming.streaming_latest_hypotheses(spark, parts).collect())) == \
        sorted(map(str, asr.latest_hypotheses(spark, sf0001).collect()))
