"""Lines of files that Spark reads in many small ranges, against Python's own line reader."""

from __future__ import annotations

import random

import pytest

from talkcorpus.operators import index as ix
from talkcorpus.sources.text_files import extracted_lines, read_lines


@pytest.fixture
def small_ranges(spark):
    names = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_lines_of_many_ranges_are_numbered_as_in_one(spark, tmp_path, small_ranges):
    r, want = random.Random(2), {}
    for name in ("a.txt", "b.txt", "empty.txt", "open.txt"):
        text = "" if name == "empty.txt" else "".join("é x" * r.randrange(9) + r.choice(["\r\n", "\n", "\r", "\r\n\r\n"]) for _ in range(200))
        text += "end" if name == "open.txt" else ""
        (tmp_path / name).write_bytes(text.encode())
        with open(tmp_path / name, encoding="utf-8") as f:
            want[name] = [line.rstrip("\n") for line in f]
    lines = read_lines(spark, str(tmp_path))
    got: dict = {n: {} for n in want}
    for row in lines.collect():
        own = got[row["path"].rsplit("/", 1)[1]]
        assert row["line_no"] not in own
        own[row["line_no"]] = row["line"]
    assert {n: [own[i] for i in range(len(own))] for n, own in got.items()} == want


def test_unpacked_archives_feed_the_index(spark, tmp_path, small_ranges):
    folder = tmp_path / "talks_b01_fr-fr.tgz" / "fr-fr" / "data" / "dev" / "txt"
    folder.mkdir(parents=True)
    (folder / "segments").write_text("".join(f"s{i} t1 {i}.0 {i}.5\n\n" for i in range(40)))
    segments = ix.parse_segments(extracted_lines(spark, str(tmp_path)))
    rows = sorted((s["seg_no"], s["segment_id"], s["archive"], s["split"]) for s in segments.collect())
    assert rows == [(i, f"s{i}", "talks_b01_fr-fr.tgz", "valid") for i in range(40)]
