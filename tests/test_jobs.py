"""Jobs that write tables, read back, on small corpora made up for these tests."""

from __future__ import annotations

import collections
import datetime as dt
import io
import wave

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkcorpus import schemas
from talkcorpus.functions.alignment import differing_words
from talkcorpus.operators import subtitles as st
from talkcorpus.operators.index import delivery_of
from talkcorpus.operators.ordering import number_by_range
from talkcorpus.plans import asr, index, subtitles
from talkcorpus.sources.tables import Corpus
from talkcorpus.streaming import results as rs

HYP = "segment_id string, talk_id string, model string, hypothesis string, decoded_at timestamp"


def corpus(spark, folder, splits):
    """One delivery b00 of two French segments for each split."""
    segs, texts = [], []
    for split in splits:
        base = f"fr-fr/data/{split}/txt/"
        for i in range(2):
            segs.append(("talks_b00_fr-fr.tgz", base + "segments", i, f"{split}_{i} talk {i}.0 {i + 1}.5"))
            texts.append(("talks_b00_fr-fr.tgz", f"{base}{split}.fr", i, f"phrase {i}"))
    spark.createDataFrame(segs, schemas.SEGMENT_LINES).write.parquet(f"{folder}/segment_lines.parquet")
    spark.createDataFrame(texts, schemas.TEXT_LINES).write.parquet(f"{folder}/text_lines.parquet")
    return str(folder)


def test_redelivery_without_a_split_removes_its_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    index.build_index_job(spark, corpus(spark, tmp_path / "first", ["train", "valid"]), out)
    spark.createDataFrame([("kept",)], "segment_id string").write.parquet(f"{out}/master/delivery=b01/split=valid")
    index.upsert_delivery_job(spark, corpus(spark, tmp_path / "second", ["train"]), out, "b00")
    got = sorted(r[0] for r in spark.read.parquet(f"{out}/master").select("segment_id").collect())
    assert got == ["kept", "train_0", "train_1"]


def test_ranks_do_not_rest_on_exchange_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select(F.lit("g").alias("g"), F.md5(F.col("id").cast("string")).alias("k"))
        ranked = number_by_range(rows, ["g"], ["k"]).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank"))
        assert tuple(ranked.first()) == (1_000_000, 0, 999_999)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_results_batches_and_reruns(spark, tmp_path):
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    first = spark.createDataFrame([("a", "t", "m", "old", day[1]), ("b", "t", "m", "one", day[1])], HYP)
    second = spark.createDataFrame([("a", "t", "m", "new", day[2]), ("b", "t", "m", "late", day[0])], HYP)
    store = str(tmp_path / "store")
    asr.upsert_results_job(spark, store, first, "one")
    for _ in range(2):
        got = asr.upsert_results_job(spark, store, second, "two")
        assert {r["segment_id"]: r["hypothesis"] for r in got.collect()} == {"a": "new", "b": "one"}


def test_stream_of_several_batches_with_restart(spark, tmp_path):
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    folder, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    heard = spark.createDataFrame([("train", "a", "t", 0.0, 1.0, "w", "un deux"), ("train", "b", "t", 1.0, 2.0, "w", "trois")],
                                  "split string, segment_id string, talk_id string, start_time double, "
                                  "end_time double, wav_path string, text_fr string")

    def arrive(name, *rows):
        spark.createDataFrame(list(rows), HYP).coalesce(1).write.parquet(f"{folder}/asr_hypotheses_{name}")

    def run():
        stream = spark.readStream.schema(schemas.ASR_HYPOTHESES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
        rs.run_results_upkeep(stream, store, ckpt, heard).awaitTermination()
        return [tuple(r) for r in rs.wer_by_model(spark, store).collect()]

    arrive("1", ("a", "t", "m", "un", day[1]), ("b", "t", "m", "trois", day[1]))
    arrive("2", ("a", "t", "m", "un deux", day[2]))
    assert run() == [("m", 2, 0.0)]
    arrive("3", ("b", "t", "m", "late and wrong", day[0]), ("a", "t", "m", None, day[3]))
    assert run() == [("m", 1, 0.0)]


def test_subtitle_files_per_language_and_system(spark, tmp_path):
    segments = spark.createDataFrame([("t", "s1", 0.0, 1.0)] * 2 + [("t", "s0", 2.0, 3.0), ("t", "s2", None, 3.0)],
                                     "talk_id string, segment_id string, start_time double, end_time double")
    latest = spark.createDataFrame([(s, "en", "x", f" {s} ") for s in ("s0", "s1", "s2")] + [("s0", "es", "x", " ")],
                                   "segment_id string, tgt_lang string, system string, prediction string")
    docs = st.srt_documents(st.translated_cues(segments, latest), st.DOCUMENT)
    want = "1\n00:00:00,000 --> 00:00:01,000\ns1\n\n2\n00:00:02,000 --> 00:00:03,000\ns0\n\n"
    assert [tuple(r) for r in docs.collect()] == [("t", "en", "x", 2, want)]
    subtitles.write_documents_job(docs, "srt", str(tmp_path / "srt"), st.DOCUMENT)
    files = list((tmp_path / "srt").glob("talk_id=t/lang=en/system=x/*.txt"))
    assert [f.read_text(encoding="utf-8") for f in files] == [want]


@pytest.mark.parametrize("ref, hyp, want", [
    ("a b c", "a x c", [("b", "x")]), ("a b", "b", [("a", "")]), ("", "a", [("", "a")]), ("a", "", [("a", "")]),
    ("a b", "c", [("b", "c"), ("a", "")]), ("a a", "a a", [])])
def test_differing_words(ref, hyp, want):
    assert differing_words(ref.split(), hyp.split()) == want


def test_confusions_add_up_to_the_edits(spark, sf0001):
    scored = asr.scored(spark, sf0001)
    edits = {r[0]: r[1] for r in scored.groupBy("model").agg(F.sum("word_ed")).collect()}
    counted = asr.word_confusions(spark, sf0001).groupBy("model").agg(F.sum("n")).collect()
    assert {r[0]: r[1] for r in counted} == edits


def test_transcription_resumes(spark, tmp_path):
    import io
    import wave
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1), w.setsampwidth(2), w.setframerate(16000)
        w.writeframes(bytes(64000))
    audio = spark.createDataFrame([("t", buf.getvalue())], schemas.SHORT_TALK_AUDIO)
    segments = spark.createDataFrame([("a", "t", "valid", 0.0, 1.0, "x"), ("b", "t", "train", 1.0, 1.5, "x"),
                                      ("b", "t", "train", 1.0, 1.5, "x"), ("c", "mute", "train", 0.0, 1.0, "x")],
                                     schemas.SHORT_TALK_SEGMENTS)
    store = str(tmp_path / "store")

    def sizes():
        return lambda clips: [f" {len(c)} " for c in clips]

    def never():
        def fail(clips):
            raise AssertionError("nothing is open")
        return fail

    asr.transcribe_open_segments(segments.filter("split = 'valid'"), audio, store, sizes, 1)
    asr.transcribe_open_segments(segments, audio, store, sizes, 2)
    got = asr.transcribe_open_segments(segments, audio, store, never, 3)
    assert sorted((r["segment_id"], r["text_pred"], r["run"]) for r in got.collect()) == [
        ("a", "32044", 1), ("b", "16044", 2), ("c", None, 2)]


def test_subtitle_files_have_the_name_of_their_talk(spark, tmp_path):
    docs = spark.createDataFrame([("t1", "en", "1\nHi\n\n"), ("t2", "en", "")], "talk_id string, lang string, srt string")
    subtitles.write_subtitle_files(docs, str(tmp_path / "srt"), ["lang", "talk_id"])
    assert (tmp_path / "srt" / "en" / "t1.srt").read_text() == "1\nHi\n\n" and (tmp_path / "srt" / "en" / "t2.srt").read_text() == ""


def test_redelivery_updates_all_stored_tables(spark, sf0001, tmp_path):
    """The first arrival of the last delivery has its sentence lines cut short (made up for the test)."""
    c, out = Corpus(spark, sf0001), str(tmp_path / "out")
    last = c.segment_lines.select(F.max(delivery_of("archive"))).first()[0]
    is_last = delivery_of("archive") == last
    index.store_deliveries(c.segment_lines, c.text_lines.withColumn("line", F.when(is_last, F.substring("line", 1, 9)).otherwise(F.col("line"))), out)
    kept_before = collections.Counter((r["split"], r["part"]) for r in index.stored_parts(spark, out).distinct().collect())
    report = {(r["split"], r["part"]): r for r in index.redeliver(c.segment_lines.filter(is_last), c.text_lines.filter(is_last), out).collect()}
    for table, built in (("asr_index", index.asr_index), ("bitext", index.bitext_long)):
        want = built(spark, sf0001)
        stored = spark.read.parquet(f"{out}/{table}").select(*want.columns)
        assert collections.Counter(map(tuple, stored.collect())) == collections.Counter(map(tuple, want.collect()))
    assert {k: r["kept"] + r["removed"] for k, r in report.items() if r["kept"] + r["removed"]} == kept_before
    assert sum(r["added"] for r in report.values()) > 0
    again = index.redeliver(c.segment_lines.filter(is_last), c.text_lines.filter(is_last), out).collect()
    assert all(r["added"] == r["removed"] == 0 for r in again)
