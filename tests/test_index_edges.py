"""Index build on lines made up by the test: blank and whitespace-only lines,
carriage returns and no-break spaces, a 'dev' folder, a comma decimal mark,
swapped times, a repeated line, files of unequal length and a missing file."""

from __future__ import annotations

from talkcorpus.operators import index as ix

A = "talks_b01_fr-en.tgz"
SEG = [
    ("fr-fr/data/dev/txt/segments", ["s1 t1 0.0 1.5\r", "   ", "s2\tt1  1.5 3.25", "s3 t1 4,0 5.0",
                                     "s4 t1 6.0 5.0", "s4 t1 6.0 5.0", "s5 t2 0.0"]),
    ("fr-en/data/dev/txt/segments", ["s1 t1 0.0 1.5", "s2 t1 1.5 3.25", "", "s9 t9 1.0 2.0"]),
    ("fr-fr/data/test/txt/segments", ["u1 t3 0.5 1.0"]),
]
TXT = [
    ("fr-fr/data/dev/txt/dev.fr", ["  Bonjour ", "", "NA", "quatre", "cinq", "cinq", "six"]),
    ("fr-en/data/dev/txt/dev.en", ["Hello", "Two", "three"]),
    ("fr-en/data/dev/txt/dev.fr", ["copie"]),
]


def tables(spark):
    seg = spark.createDataFrame([(A, m, i, l) for m, ls in SEG for i, l in enumerate(ls)],
                                "archive string, member string, line_no bigint, line string")
    txt = spark.createDataFrame([(A, m, i, l) for m, ls in TXT for i, l in enumerate(ls)],
                                "archive string, member string, line_no bigint, line string")
    return seg, txt


def test_parse_segments(spark):
    seg, _ = tables(spark)
    rows = {(r["pair"], r["split_dir"], r["seg_no"]): r for r in ix.parse_segments(seg).collect()}
    fr = [rows[("fr-fr", "dev", i)] for i in range(6)]
    assert [r["segment_id"] for r in fr] == ["s1", "s2", "s3", "s4", "s4", "s5"]
    assert fr[0]["split"] == "valid" and fr[0]["split_dir"] == "dev"
    assert (fr[1]["start_time"], fr[1]["end_time"]) == (1.5, 3.25)
    assert fr[2]["start_time"] is None and fr[2]["end_time"] == 5.0
    assert fr[5]["end_time"] is None
    assert rows[("fr-en", "dev", 2)]["segment_id"] == "s9"
    assert rows[("fr-fr", "test", 0)]["split"] == "test"


def test_quarantine_reasons(spark):
    seg, _ = tables(spark)
    got = sorted((r["member"].split("/")[0], r["line_no"], r["reason"]) for r in ix.segment_quarantine(seg).collect())
    assert got == [("fr-fr", 3, "time"), ("fr-fr", 4, "order"), ("fr-fr", 5, "order"), ("fr-fr", 6, "fields")]


def test_alignment_and_master(spark):
    seg, txt = tables(spark)
    al = {(r["pair"], r["seg_no"]): r["text"] for r in ix.align_sentences(seg, txt).collect()}
    # French: segment i (blank segment lines dropped) meets sentence line i (blank lines kept)
    assert al[("fr-fr", 0)] == "Bonjour" and al[("fr-fr", 1)] is None and al[("fr-fr", 2)] == "NA"
    assert ("fr-fr", 6) not in al
    # English: three sentence lines for three segments; the copied .fr file is not the target
    assert al[("fr-en", 2)] == "three"
    m = {(r["segment_id"]): r for r in ix.master_index(seg, txt).collect() if r["split"] == "valid"}
    assert m["s1"]["text_en"] == "Hello" and m["s2"]["text_en"] == "Two"
    assert m["s1"]["wav_path"] == "data/temp/fr-fr/data/dev/wav/t1.flac"
    assert m["s3"]["text_es"] is None
    # a repeated id on both sides multiplies as an SQL left join does: 2 × 2
    assert len([r for r in ix.master_index(seg, txt).collect() if r["segment_id"] == "s4"]) == 4


def test_length_mismatch(spark):
    seg, txt = tables(spark)
    got = {(r["pair"], r["split_dir"]): (r["n_segments"], r["n_lines"], r["aligned"], r["cut"])
           for r in ix.length_mismatch_report(seg, txt).collect()}
    assert got[("fr-fr", "dev")] == (6, 7, 6, 1)
    assert got[("fr-en", "dev")] == (3, 3, 3, 0)
    assert got[("fr-fr", "test")] == (1, 0, 0, 1)
