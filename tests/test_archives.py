"""Archive source on a small .tgz built by the test: members listed, text
members carried, recordings never read, lines numbered as Python reads them,
a missing archive reported, and the lines feed the segment parser."""

from __future__ import annotations

import io
import tarfile

import pytest

from talkcorpus.operators import index as ix
from talkcorpus.sources.archives import member_lines, read_archive_members


def make_archive(path):
    members = {
        "fr-fr/data/dev/txt/segments": b"s1 t1 0.0 1.5\r\n\r\ns2 t1 1.5 3.0\n",
        "fr-fr/data/dev/txt/dev.fr": b"Bonjour \xc2\xa0\nAu revoir\rFin",
        "fr-fr/data/dev/txt/dev.yaml": b"- {duration: 3.0}\n",
        "fr-fr/data/dev/wav/t1.flac": b"\x00" * 64,
        "fr-fr/data/dev/txt/._segments": b"",
        "README.md": b"made-up readme\n",
    }
    with tarfile.open(path, "w:gz") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            info.mtime = 1767225600
            tar.addfile(info, io.BytesIO(data))


def test_read_archive_and_lines(spark, tmp_path):
    path = tmp_path / "talks_b01_fr-fr.tgz"
    make_archive(path)
    df = read_archive_members(spark, [str(path)]).cache()
    listed = {r["member"]: r for r in df.collect()}
    assert len(listed) == 6 and {r["archive"] for r in listed.values()} == {"talks_b01_fr-fr.tgz"}
    assert listed["fr-fr/data/dev/wav/t1.flac"]["content"] is None
    assert listed["fr-fr/data/dev/wav/t1.flac"]["size_bytes"] == 64
    assert listed["README.md"]["content"] is None
    assert listed["fr-fr/data/dev/txt/._segments"]["content"] == bytearray(b"")

    lines = {(r["member"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in member_lines(df).collect()}
    assert lines == {("segments", 0): "s1 t1 0.0 1.5", ("segments", 1): "", ("segments", 2): "s2 t1 1.5 3.0",
                     ("dev.fr", 0): "Bonjour \u00a0", ("dev.fr", 1): "Au revoir", ("dev.fr", 2): "Fin",
                     ("dev.yaml", 0): "- {duration: 3.0}"}
    segs = ix.parse_segments(member_lines(df).filter("member like '%/segments'"))
    assert [(r["segment_id"], r["seg_no"], r["split"]) for r in segs.orderBy("seg_no").collect()] == \
        [("s1", 0, "valid"), ("s2", 1, "valid")]


def test_archives_named_by_uri_give_the_same_rows(spark, tmp_path):
    path = tmp_path / "talks_b01_fr-fr.tgz"
    make_archive(path)
    plain, uri = (sorted(map(tuple, read_archive_members(spark, [p]).select("archive", "member", "size_bytes", "modified").collect())) for p in (str(path), path.as_uri()))
    assert plain == uri and len(plain) == 6


def test_missing_archive_fails_the_read(spark, tmp_path):
    with pytest.raises(Exception, match="missing.tgz"):
        read_archive_members(spark, [str(tmp_path / "missing.tgz")]).collect()
