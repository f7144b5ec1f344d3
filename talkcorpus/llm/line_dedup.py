"""Removal of boilerplate lines: lines that many documents share.

Lines are counted by the hash of their key.  The keys found in enough documents
go into a sharded minimal perfect hash: each key has its own slot, without gaps,
in an array of fingerprints and one of document counts.  Documents then
look their lines up in those arrays; no line is joined.
"""

from __future__ import annotations

import io
import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrays import FOLDED, NOT_SPACE, U64, Spans, line_spans, mix, span_hashes, word_spans
from .tables import free_name, rows_from, stored, with_columns

#: Keys in one shard, on average.
SHARD_KEYS = 1 << 16
#: The largest index that is sent to every executor whole, and what a key takes in it.
INDEX_BYTES, KEY_BYTES = 64 << 20, 12


def line_keys(column: pa.Array) -> tuple[Spans, np.ndarray]:
    """The lines of each text and the hashes of their keys: white space at
    both ends removed, A-Z in lower case.  A blank line's key is 0."""
    lines, words = line_spans(column), word_spans(column, NOT_SPACE)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends) - 1
    filled = first <= last
    keys = np.zeros(len(lines.starts), U64)
    keys[filled] = span_hashes(lines.data, words.starts[first[filled]], words.ends[last[filled]], values=FOLDED)[0]
    return lines, keys


class PerfectHash:
    """A minimal perfect hash of one shard with a fingerprint and a document
    count for each key.  Keys that share a position on one level move on to the
    next."""

    def __init__(self, levels: list[np.ndarray], high: np.ndarray, low: np.ndarray, counts: np.ndarray):
        self.levels, self.high, self.low, self.counts = levels, high, low, counts
        ranks = np.cumsum([0] + [int(np.bitwise_count(x).sum()) for x in levels])
        self.ranks = [r + np.cumsum(np.bitwise_count(x), dtype=np.int64) - np.bitwise_count(x) for r, x in zip(ranks, levels)]

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> PerfectHash:
        levels, rest = [], keys
        while len(rest):
            bits = 64 * (2 * len(rest) // 64 + 1)
            at = PerfectHash._position(rest, len(levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view(U64))
            rest = rest[~alone[at]]
        made = PerfectHash(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint32))
        slot = made.slots(keys)
        made.high[slot], made.low[slot] = keys >> U64(32), keys & U64(0xFFFF)
        made.counts[slot] = np.minimum(counts, 0xFFFFFFFF)
        return made

    @staticmethod
    def _position(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(keys + U64(level + 1)) % U64(bits)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that are not in the shard."""
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self._position(keys[open_], level, 64 * len(words))
            word, bit = words[at >> 6], (at & 63).astype(U64)
            here = (word >> bit) & U64(1) == 1
            below = np.bitwise_count(word & ((U64(1) << bit) - U64(1)))
            slots[open_[here]] = (ranks[at >> 6] + below)[here]
            open_ = open_[~here]
        return slots

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each key was found; 0 if it is not indexed.
        Another key passes for an indexed one once in 2**48 look-ups."""
        slot = self.slots(keys)
        known = (slot >= 0) & (self.high[slot] == keys >> U64(32)) & (self.low[slot] == (keys & U64(0xFFFF)))
        return np.where(known, self.counts[slot], 0)

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, *self.levels, high=self.high, low=self.low, counts=self.counts)
        return out.getvalue()

    @staticmethod
    def unpacked(data: bytes) -> PerfectHash:
        x = np.load(io.BytesIO(data))
        return PerfectHash([x[f"arr_{i}"] for i in range(len(x.files) - 3)], x["high"], x["low"], x["counts"])


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, documents): in how many rows of ``docs`` each line key occurs."""
    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        lines, keys = line_keys(piece.column(0))
        # The text's number in the low bits tells apart the texts that a key is in.
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], lines.owner()[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        keys, counts = np.unique(keys[new & (keys > 0)], return_counts=True)
        return [pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))]

    return rows_from(docs.select(text), "key long, documents long", compute, text).groupBy("key").agg(F.sum("documents").alias("documents"))


def index_lines(counts: DataFrame) -> DataFrame:
    """One perfect hash for each shard of the counted keys: (shard, keys, index)."""
    shards = max(1, counts.count() // SHARD_KEYS)

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(U64)
        index = PerfectHash.build(keys, table["documents"].to_numpy())
        return pa.table({"shard": table["shard"][:1], "shards": pa.array([shards], pa.int64()), "index": pa.array([index.packed()], pa.binary())})

    return (counts.withColumn("shard", F.pmod(F.shiftrightunsigned("key", 20), F.lit(shards)))
            .groupBy("shard").applyInArrow(build, "shard long, shards long, index binary"))


class Index:
    """The shards of an index, unpacked when they are first asked for."""

    def __init__(self, shards: int, packed: dict[int, bytes]):
        self.shards, self.packed, self.open = shards, packed, {}

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each key was found; 0 if it is not indexed."""
        shard, found = ((keys >> U64(20)) % U64(self.shards)).astype(np.int64), np.zeros(len(keys), np.int64)
        for s in np.intersect1d(shard, list(self.packed)):
            if s not in self.open:
                self.open[s] = PerfectHash.unpacked(self.packed[s])
            here = np.flatnonzero(shard == s)
            found[here] = self.open[s].documents(keys[here])
        return found


def without_lines(column: pa.Array, index: Index | PerfectHash, min_documents: int) -> list[pa.Array]:
    """The texts without the lines that the index has in so many documents,
    their line counts before, and how many lines went."""
    lines, keys = line_keys(column)
    gone = (index.documents(keys) >= min_documents) & (keys > 0)
    dropped, texts = np.add.reduceat(gone, lines.first[:-1], dtype=np.int64), column.to_pylist()
    for t in np.flatnonzero(dropped):
        stays = ~gone[lines.first[t]:lines.first[t + 1]]
        texts[t] = "\n".join([x for x, s in zip(texts[t].split("\n"), stays) if s])
    return [pa.array(texts, pa.string()), pa.array(np.diff(lines.first)), pa.array(dropped)]


def drop_by_parts(docs: DataFrame, common: DataFrame, min_documents: int, text: str, added: str) -> DataFrame:
    """The way for an index that is too large to send to every executor: the
    documents are dealt into parts of some megabytes, and each part gets an index of
    its own lines only.  Documents are written once and shuffled once, whatever the size of
    the index; lines move as hashes."""
    part = free_name(docs.columns, "part")
    # Parts get their numbers by chance; they are written out before anything relies on them.
    dealt = stored(with_columns(docs, f"`{part}` long", lambda piece: [pa.array([secrets.randbits(63)] * piece.num_rows, pa.int64())], text), "lines")

    def keys_of(piece: pa.RecordBatch) -> list[pa.Array]:
        lines, keys = line_keys(piece.column(0))
        pairs = np.unique(np.stack([piece.column(1).to_numpy()[lines.owner()], keys.view(np.int64)]), axis=1)
        return [pa.array(pairs[0]), pa.array(pairs[1])]

    wanted = rows_from(dealt.select(text, part), f"`{part}` long, key long", keys_of, text).join(common, "key")
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(added).fields])
    names, at = docs.columns, docs.columns.index(text)

    def probe(rows: pa.Table, found: pa.Table) -> pa.Table:
        keys, first = np.unique(found["key"].to_numpy().view(U64), return_index=True)
        index = PerfectHash.build(keys, found["documents"].to_numpy()[first])
        columns = [rows[c] for c in names]
        columns[at], n_lines, dropped = without_lines(pa.concat_arrays(columns[at].chunks), index, min_documents)
        return pa.table([*columns, n_lines, dropped], schema.names)

    return dealt.groupBy(part).cogroup(wanted.groupBy(part)).applyInArrow(probe, schema)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, text: str = "text") -> DataFrame:
    """Take lines found in ``min_documents`` documents or more out of all texts.

    Lines are compared without white space at their ends and without regard
    to the case of A-Z; blank lines always stay.  Every row counts as a
    document.  The kept lines stay as they are, joined by line feeds.  Adds
    ``n_lines`` (before) and ``n_dropped``.  A null text without dropped lines
    stays null and counts as one empty line.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")])
    common = stored(count_lines(docs, text).filter(F.col("documents") >= min_documents), "common-lines")
    added = "n_lines long, n_dropped long"
    if common.count() * KEY_BYTES > INDEX_BYTES:
        return drop_by_parts(docs, common, min_documents, text, added)
    shards = index_lines(common).collect()
    sent = docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["index"]) for r in shards})
    total, at, opened = shards[0]["shards"] if shards else 1, docs.columns.index(text), []

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        if not opened:
            opened.append(Index(total, sent.value))
        return without_lines(piece.column(at), opened[0], min_documents)

    out = with_columns(docs, f"`{text}` {docs.schema[text].dataType.simpleString()}, {added}", compute, text)
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], "n_lines", "n_dropped")
