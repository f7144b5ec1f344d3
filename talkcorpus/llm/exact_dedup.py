"""Documents whose texts are equal but for white space.

Texts are dealt to tasks by an extendible-hash index.  Its directory tells the
leading bits of a text's key apart; where a bucket holds more text than it should,
one more bit splits it, and a bucket that no bit can split any further (very many copies
of one text) gets overflow pages.  The task that owns a page finds the texts of one key and
compares their bytes, so two texts with one key by chance stay apart.  The directory has
a bounded number of entries, and everything runs inside Spark's own operators.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import free_name, stored

#: Leading bits of a key that the directory can tell apart.
DIRECTORY_BITS = 16
#: Bytes of text in a bucket before it is split.
BUCKET_BYTES = 64 << 20


def keyed(docs: DataFrame, doc_id: str, text: str, key_bits: int) -> DataFrame:
    """(doc_id, n_chars, body, key, cell): the text without white space, its
    hash, and the part of the hash that the directory looks at."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bodies = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.length(whole).alias("n_chars"), F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "").alias("body"))
    unused = 64 - key_bits
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("body"), unused), unused)
    return bodies.withColumn("key", key).withColumn("cell", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int"))


def directory(rows: DataFrame, bucket_bytes: int) -> DataFrame:
    """(cell, bucket, pages) for each cell of rows of (cell, size).

    Doubling the directory splits the overfull buckets by one more bit of their
    cells.  A cell thus ends in the largest bucket around it that is not overfull,
    which is found by adding up the buckets of all depths at once.
    """
    cells = stored(rows.groupBy("cell").agg(F.sum("size").alias("size")), "cells")
    # A bucket may hold more where the whole would need more buckets than there are cells.
    most = max(bucket_bytes, (cells.agg(F.sum("size")).first()[0] or 0) >> (DIRECTORY_BITS - 1))
    depths = cells.select("cell", "size", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(cell, {DIRECTORY_BITS} - depth)"))
    held = depths.withColumn("held", F.sum("size").over(Window.partitionBy("depth", "prefix")))
    found = held.filter((F.col("held") <= most) | (F.col("depth") == DIRECTORY_BITS)).groupBy("cell").agg(F.min(F.struct("depth", "prefix", "held")).alias("at"))
    # With a one before its prefix, a bucket's number tells its depth too.
    return found.select("cell", F.expr("shiftleft(1, at.depth) + at.prefix").alias("bucket"), F.ceil(F.greatest(F.col("at.held"), F.lit(1)) / most).cast("int").alias("pages"))


def page_of(pages: str) -> Column:
    """The page of its bucket that a row goes to: any will do, if copies are spread evenly."""
    return F.pmod(F.xxhash64("doc_id"), F.col(pages)).cast("int")


def equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, key_bits: int = 64) -> DataFrame:
    """One row (doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are equal if they are the same without spaces, tabs and line ends; null
    counts as empty.  Of a group the row with the longest text stays, among these the
    one with the smallest id, a null id first.  Rows with one id and equal texts are kept or
    dropped together.  ``text_sha256`` is the digest of the text without white space.
    """
    scanned = keyed(docs, doc_id, text, key_bits)
    digest = F.sha2("body", 256)
    rows = stored(scanned.select("doc_id", "n_chars", "key", "cell", digest.alias("text_sha256"), (F.octet_length("body") + 64).cast("long").alias("size")), "rows")
    # At most 2 ** DIRECTORY_BITS entries.
    entries = F.broadcast(stored(directory(rows, bucket_bytes), "directory"))

    # Longest text first, then smallest id, as one number: ordinary aggregates take it without sorting.
    rank = (F.coalesce("doc_id", F.lit(-(1 << 63))).cast("decimal(38,0)") - F.col("n_chars").cast("decimal(18,0)") * F.lit(Decimal(1 << 64))).cast("decimal(38,0)")
    owned = scanned.join(entries, "cell").select("doc_id", rank.alias("rank"), "key", "body", "bucket", "pages", page_of("pages").alias("page")).repartition("bucket", "page")
    chains = owned.groupBy("bucket", "page", "key", "body").agg(F.count("*").alias("n"), F.min_by("doc_id", "rank").alias("keep_id"), F.min("rank").alias("rank"), F.max("pages").alias("pages"))
    # Copies on several pages of one bucket come together by their digests.
    groups = chains.select("key", digest.alias("text_sha256"), "n", "keep_id", "rank", "pages").groupBy("key", "text_sha256").agg(
        F.sum("n").alias("group_size"), F.min_by("keep_id", "rank").alias("keep_id"), F.max("pages").alias("pages"))
    groups = groups.select("key", "text_sha256", "group_size", "keep_id", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"))
    found = rows.join(entries, "cell").withColumn("page", page_of("pages")).join(groups, ["key", "text_sha256", "page"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of equal texts, with all its columns."""
    key, body = (free_name(docs.columns, n) for n in ("kept_id", "kept_sha256"))
    kept = equal_texts(docs, doc_id, text).filter("kept").select(F.col("doc_id").alias(key), F.col("text_sha256").alias(body)).distinct()
    whole = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")
    marked = docs.withColumn(body, F.sha2(whole, 256))
    same = marked[doc_id].cast("long").eqNullSafe(kept[key]) & (marked[body] == kept[body])
    one = marked.join(kept, same, "left_semi").dropDuplicates([doc_id, body])
    return one.select(*[F.col(f"`{c}`") for c in docs.columns])
