"""Running numpy functions over whole tables of documents, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import BATCH_BYTES, BATCH_SETTING, light_batches, scratch_path

#: Bytes of text that a numpy function gets at once, unless one text is longer.
PIECE_BYTES = 2_000_000
#: And the most texts, so that arrays with some values for each text stay small.
PIECE_ROWS = 4_000


def pieces(batch: pa.RecordBatch, text: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, in order; all
    of much the same size."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    size = max(size, int(ends[-1]) // max(1, round(ends[-1] / size)) + 1) if len(ends) else size
    begin = 0
    while begin < batch.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, min(begin + PIECE_ROWS, int(np.searchsorted(ends, before + size, side="right"))))
        yield batch.slice(begin, end - begin)
        begin = end


def with_columns(docs: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                 text: str = "text", drop: tuple[str, ...] = (), size: int = PIECE_BYTES) -> DataFrame:
    """Add the columns that ``compute`` returns for each piece of the table.

    ``added`` names and types them as in ``"n_words long, kept string"``.  A
    column of the table that has one of these names is replaced; all others
    stay, except those in ``drop``.  No rows are added or lost.
    """
    new = T.StructType.fromDDL(added)
    gone = {n.lower() for n in (*new.names, *drop)}
    keep = [i for i, c in enumerate(docs.columns) if c.lower() not in gone]
    schema = T.StructType([docs.schema[i] for i in keep] + new.fields)
    at, names = docs.columns.index(text), schema.names

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, at, size):
                yield pa.RecordBatch.from_arrays([piece.column(i) for i in keep] + compute(piece), names)

    return light_batches(docs).mapInArrow(run, schema)


def rows_from(docs: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
              text: str = "text", size: int = PIECE_BYTES) -> DataFrame:
    """A table of the rows that ``compute`` makes of each piece."""
    at, names = docs.columns.index(text), T.StructType.fromDDL(schema).names

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, at, size):
                yield pa.RecordBatch.from_arrays(compute(piece), names)

    return light_batches(docs).mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: what follows no
    longer depends on executors that made it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_blocks(docs: DataFrame, blocks: Iterator, probe: Callable[[DataFrame, object], DataFrame], name: str) -> DataFrame:
    """Take the documents past one block of broadcast data after the other.
    Each pass is written out before the next block is sent, so that executors
    hold one block at a time, however large the whole is."""
    for i, block in enumerate(blocks):
        docs = probe(stored(docs, name) if i else docs, block)
    return docs


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at random by the hash of ``key``, or all if there
    are fewer: the same rows at every run and however the table is split."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(7)), F.lit(1 << 30)) < int(most / total * (1 << 30)))


def fold_of(doc_id: str, folds: int):
    """The fold that a document falls into: crc32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added while the table has such a column."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
