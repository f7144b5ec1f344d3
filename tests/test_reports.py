"""Exact rounding of report figures, and the files that subtitle jobs write."""

from __future__ import annotations

from pyspark.sql import functions as F

from talkcorpus.functions.numbers import ratio_half_up
from talkcorpus.plans.subtitles import write_documents_job


def test_ratios_round_half_up_exactly(spark):
    rows = spark.createDataFrame([(150, 3000001), (150, 3000000), (1, 8), (5, 0), (None, 3)], "a long, b long")
    got = [r[0] for r in rows.select(ratio_half_up(F.col("a"), F.col("b"), 2, 100)).collect()]
    assert got == [0.0, 0.01, 12.5, 0.0, None]


def test_each_talk_gets_one_text_file(spark, tmp_path):
    # Made up for the test: two short subtitle documents.
    texts = {"t1": "1\n00:00:00,000 --> 00:00:01,000\nDéjà vu\n\n", "t2": "one line"}
    write_documents_job(spark.createDataFrame(list(texts.items()), "talk_id string, doc string"), "doc", str(tmp_path / "out"))
    for talk, text in texts.items():
        (file,) = (tmp_path / "out" / f"talk_id={talk}").glob("part-*")
        assert file.read_bytes().decode() == text.removesuffix("\n") + "\n"
