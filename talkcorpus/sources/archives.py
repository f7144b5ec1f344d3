"""Corpus archives (gzip tar) as tables.

``read_archive_members`` lists the members of each archive and carries the
bytes of the members the indexer extracts (text and metadata, never
recordings).  It is a Python Data Source with one input partition per
archive: gzip is not splittable, so parallelism is the number of archives,
and each task streams its archive once without extracting it to disk.  Archives may lie
on shared storage: paths may be URIs of a file system that Arrow knows (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
A path that does not exist fails the read: a corpus without it would be incomplete.

``member_lines`` turns the carried text members into numbered lines — the
``segment_lines`` / ``text_lines`` shape the index jobs read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from .named_files import file_system

ARCHIVE_SCHEMA = "archive string, member string, size_bytes bigint, modified timestamp, content binary"
TEXT_SUFFIXES = (".yaml", ".fr", ".en", ".es", ".pt", ".txt")


def is_text_member(name: str) -> bool:
    """Members the indexer extracts: a text or metadata suffix, or 'segments'
    anywhere in the path (case-sensitive)."""
    return "segments" in name or name.endswith(TEXT_SUFFIXES)


def text_member(member: Column) -> Column:
    """The same rule as a Column predicate, for listings already in a table."""
    keep = member.contains("segments")
    for ext in TEXT_SUFFIXES:
        keep = keep | member.endswith(ext)
    return keep


class _ArchiveReader(DataSourceReader):
    def __init__(self, paths: list[str], with_content: bool):
        self.paths = paths
        self.with_content = with_content

    def partitions(self):
        return [InputPartition(p) for p in self.paths]

    def read(self, partition):
        import tarfile
        path = partition.value
        archive = os.path.basename(path)
        store, place = file_system(path)
        with store.open_input_stream(place, compression=None) as stream, tarfile.open(fileobj=stream, mode="r|gz") as tar:
            for m in tar:
                name = m.name + ("/" if m.isdir() and not m.name.endswith("/") else "")
                content = None
                if self.with_content and m.isfile() and is_text_member(name):
                    content = tar.extractfile(m).read()
                yield (archive, name, int(m.size),
                       datetime.fromtimestamp(m.mtime, tz=timezone.utc).replace(tzinfo=None)
                       if m.mtime else None, content)


class CorpusArchiveSource(DataSource):
    """``spark.read.format("corpus_archive").option("paths", "a.tgz,b.tgz")``;
    option ``content`` = "text" (default) carries text members' bytes, "none"
    lists only."""

    @classmethod
    def name(cls):
        return "corpus_archive"

    def schema(self):
        return ARCHIVE_SCHEMA

    def reader(self, schema):
        paths = [p for p in self.options.get("paths", "").split(",") if p]
        return _ArchiveReader(paths, self.options.get("content", "text") != "none")


def read_archive_members(spark: SparkSession, paths: Sequence[str], with_content: bool = True) -> DataFrame:
    """One row per archive member: (archive, member, size_bytes, modified, content)."""
    spark.dataSource.register(CorpusArchiveSource)
    return (spark.read.format("corpus_archive").option("paths", ",".join(paths))
            .option("content", "text" if with_content else "none").load())


def member_lines(members: DataFrame) -> DataFrame:
    """(archive, member, line_no, line) of every carried member, in file
    order from 0.  Lines end at \\n, \\r\\n or \\r; a final line ending gives
    no extra empty line; blank lines are kept."""
    text = F.decode(F.col("content"), "UTF-8")
    parts = F.split(text, "\r\n|\n|\r")
    # Drop the empty piece that follows a final line ending.
    parts = F.when(F.length(text) == 0, F.array().cast("array<string>")).when(
        text.rlike("(\r\n|\n|\r)$"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (members.filter(F.col("content").isNotNull())
            .select("archive", "member", F.posexplode_outer(parts).alias("line_no", "line"))
            .filter(F.col("line").isNotNull())
            .select("archive", "member", F.col("line_no").cast("long").alias("line_no"), "line"))
