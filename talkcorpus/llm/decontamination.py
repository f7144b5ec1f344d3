"""Documents that quote an evaluation benchmark.

The training texts are cut into shards of some megabytes.  Each shard gets a
suffix array over its words, in which every passage of the benchmark is found
by binary search, wherever it stands, and from there the longest verbatim match with
the item, with its place in the document and in the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import ALNUM, BASE, FOLDED, U64, Spans, ranges, word_spans
from .tables import free_name, in_blocks, with_columns

#: Bytes of benchmark text that executors hold at a time.
BLOCK_BYTES = 8 << 20
#: Bytes of training text in one suffix array.
SHARD_BYTES = 4_000_000

MATCHES = "array<struct<doc_word: int, n_words: int, item_word: int, item_id: string>>"


class Passages(NamedTuple):
    """The windows of some benchmark items.  Each distinct window stands once in
    ``words`` (word hashes, 0 after the end) with its word count in ``sizes``.
    Window w is found in the groups ``groups[w]`` to ``groups[w + 1]``, one for each
    item that has it, and group g holds the ``copies[g]`` to ``copies[g + 1]`` of
    ``places``: where the item has the window, in the order of what follows it.
    Places count in ``flat``, all items' words with a 0 after each item."""

    words: np.ndarray
    sizes: np.ndarray
    groups: np.ndarray
    items: np.ndarray
    copies: np.ndarray
    places: np.ndarray
    flat: np.ndarray
    begins: np.ndarray
    ids: list[str | None]


def with_gaps(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with a 0 after each text, so that no passage
    reaches over two; and where each text begins."""
    texts = len(spans.first) - 1
    begins = spans.first + np.arange(texts + 1)
    flat = np.zeros(len(spans.starts) + texts, U64)
    flat[ranges(begins[:-1], np.diff(spans.first))] = spans.hashes(FOLDED) | U64(1)
    return flat, begins


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before, and the end of the table."""
    new = np.ones(len(keys[0]) + 1, bool)
    new[1:-1] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new) if len(keys[0]) else np.zeros(1, np.int64)


def passages(ids: list[str | None], texts: list[str | None], size: int) -> Passages:
    """All runs of ``size`` words of each item; an item with fewer words is one."""
    flat, begins = with_gaps(word_spans(pa.array(texts, pa.string()), ALNUM))
    totals = np.diff(begins) - 1
    counts = np.where(totals > 0, np.maximum(totals - size + 1, 1), 0)
    places, items = ranges(begins[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    sizes = np.minimum(totals, size)[items]
    rank = np.zeros(len(flat), np.int64)
    if len(places):
        rank[suffix_array(flat, int(totals.max()) + 1)] = np.arange(len(flat))
    order = np.argsort(rank[places])
    places, items, sizes = places[order], items[order], sizes[order]
    # Equal windows follow each other now; number them, and put each item's copies together.
    padded, differs = np.concatenate([flat, np.zeros(size, U64)]), np.zeros(len(places), bool)
    for k in range(size):
        word = np.where(k < sizes, padded[places + k], 0)
        differs[1:] |= word[1:] != word[:-1]
    window = np.cumsum(differs)
    order = np.lexsort([np.arange(len(places)), items, window])
    places, items, sizes, window = places[order], items[order], sizes[order], window[order]
    copies = changes(window, items)
    groups = changes(window[copies[:-1]])
    first = copies[groups[:-1]]
    words = padded[places[first][:, None] + np.arange(size)]
    words[np.arange(size) >= sizes[first][:, None]] = 0
    return Passages(words, sizes[first], groups, items[copies[:-1]], copies, places, flat, begins, ids)


def benchmark_blocks(benchmark: DataFrame, size: int, item_id: str, text: str) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size; one empty block if it is empty."""
    ids, texts, held, sent = [], [], 0, False
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held > BLOCK_BYTES:
            yield passages(ids, texts, size)
            ids, texts, held, sent = [], [], 0, True
    if ids or not sent:
        yield passages(ids, texts, size)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``words`` in the order of what follows them, compared over
    ``depth`` words.  Ranks of short runs are packed into one number to
    rank longer runs."""
    ranks = np.unique(words, return_inverse=True)[1]
    reach = 1
    while True:
        many = min(-(-depth // reach), 62 // max(1, int(ranks.max() + 1).bit_length()))
        bits = int(ranks.max() + 1).bit_length()
        padded = np.concatenate([ranks, np.zeros(many * reach, np.int64)])
        key = ranks
        for k in range(1, many):
            key = key << bits | padded[k * reach:k * reach + len(ranks)]
        order = np.argsort(key)
        reach *= many
        if reach >= depth:
            return order
        key = key[order]
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.diff(key, prepend=key[0]) != 0)


def first_place(words: np.ndarray, suffixes: np.ndarray, sought: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for all sought passages at once: the first suffix that is
    not before the passage, or with ``after`` the first that is past those
    beginning with it.  ``words`` has a passage's length of zeros at its end."""
    low, high = np.zeros(len(sought), np.int64), np.full(len(sought), len(suffixes))
    columns = np.arange(sought.shape[1])
    rows = np.arange(len(sought))
    beyond = columns >= sizes[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = words[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + columns]
        other = (there != sought) & ~beyond
        at = other.argmax(1)
        less = np.where(other[rows, at], there[rows, at] < sought[rows, at], after)
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


class Common:
    """How far the words at places of the documents and of the items agree, by
    Rabin-Karp hashes of runs and binary search for the longest equal ones."""

    def __init__(self, docs: np.ndarray, items: np.ndarray):
        self.split, self.all = len(docs), np.concatenate([docs, items, np.zeros(1, U64)])
        self.powers = np.full(len(self.all), BASE, U64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        self.sums = np.concatenate([np.zeros(1, U64), np.cumsum(self.all * self.powers)])

    def run(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.powers[len(self.powers) - 1 - starts]

    def length(self, doc: np.ndarray, item: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``doc`` and ``item`` on, ``most`` at the most."""
        low, high, item = np.zeros(len(doc), np.int64), most.copy(), item + self.split
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.run(doc, middle) == self.run(item, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, item: np.ndarray, doc: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the item's words sort before the document's, equal for ``length``."""
        return self.all[item + self.split + length] < self.all[doc + length]


def longest_matches(column: pa.Array, sought: Passages) -> tuple[np.ndarray, pa.Array]:
    """Word counts of the texts, and for each its longest verbatim matches.

    For every place where a window of an item stands, the longest match with that
    item is looked up among the item's copies of the window.  They are sorted by what follows, so
    the best one is next to where the document's words would stand; memory and time
    follow the places, however often a text or an item repeats itself."""
    spans = word_spans(column, ALNUM)
    texts, width = len(column), sought.words.shape[1]
    flat, begins = with_gaps(spans)
    place = group = np.zeros(0, np.int64)
    if len(sought.sizes) and len(spans.starts):
        suffixes = suffix_array(flat, width)
        words = np.concatenate([flat, np.zeros(width, U64)])
        low = first_place(words, suffixes, sought.words, sought.sizes, False)
        hits = np.flatnonzero((words[suffixes[np.minimum(low, len(suffixes) - 1)][:, None] + np.arange(width)] == sought.words).sum(1, where=np.arange(width) < sought.sizes[:, None]) == sought.sizes)
        many = first_place(words, suffixes, sought.words[hits], sought.sizes[hits], True) - low[hits]
        place, hit = suffixes[ranges(low[hits], many)], np.repeat(hits, many)
        shared = np.diff(sought.groups)[hit]
        place, group = np.repeat(place, shared), ranges(sought.groups[hit], shared)
    text, item = np.searchsorted(begins, place, side="right") - 1, sought.items[group]
    length = found = np.zeros(0, np.int64)
    if len(place):
        common = Common(flat, sought.flat)
        doc_end, item_end = begins[text + 1] - 1, sought.begins[item + 1] - 1
        agree = lambda rows, at: common.length(place[rows], at, np.minimum(doc_end[rows] - place[rows], item_end[rows] - at))
        first, last = sought.copies[group], sought.copies[group + 1] - 1
        low, high = first.copy(), last + 1
        while len(open_ := np.flatnonzero((low < high) & (first < last))):
            middle = (low[open_] + high[open_]) // 2
            at = sought.places[middle]
            less = common.before(at, place[open_], agree(open_, at))
            low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
        every = np.arange(len(place))
        left, right = sought.places[np.maximum(low - 1, first)], sought.places[np.minimum(low, last)]
        length, other = agree(every, left), agree(every, right)
        found, length = np.where(other > length, right, left), np.maximum(length, other)
    # A match that ends where the one before it ends is a part of that one.
    order = np.lexsort([place, item, text])
    text, item, end = text[order], item[order], (place + length)[order]
    head = changes(text, item, end)[:-1]
    rows, text, item = order[head], text[head], item[head]
    matches = pa.StructArray.from_arrays(
        [pa.array(place[rows] - begins[text], pa.int32()), pa.array(length[rows], pa.int32()), pa.array(found[rows] - sought.begins[item], pa.int32()),
         pa.array([sought.ids[i] for i in item], pa.string())], ["doc_word", "n_words", "item_word", "item_id"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=texts))]).astype(np.int32)
    return np.diff(spans.first), pa.ListArray.from_arrays(pa.array(ends), matches)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 13, share: float = 0.05,
                   text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add what each document has in common with the benchmark.

    Words are runs of letters and digits, A-Z in lower case.  A passage is
    ``size`` consecutive words of an item, or all words of a shorter one.  Adds
    ``n_words``; ``matches``, the longest runs shared with an item, each with its place
    and none inside another of the same item; ``n_hit``, the words inside any of them; and ``contaminated``: whether these
    are at least the ``share`` of all words.  Null and empty texts, of documents or
    items, have no words.
    """
    found = free_name(docs.columns, "found")
    spark = docs.sparkSession

    def probe(rows: DataFrame, block: Passages) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)
        earlier = found in rows.columns
        place = rows.columns.index(text)

        def compute(piece: pa.RecordBatch) -> list[pa.Array]:
            counts, matches = longest_matches(piece.column(place), sent.value)
            return [pa.array(counts), matches]

        out = with_columns(rows, f"n_words long, `{found}_` {MATCHES}", compute, text, size=SHARD_BYTES)
        both = F.concat(found, f"{found}_") if earlier else F.col(f"{found}_")
        return out.withColumn(found, both).drop(f"{found}_")

    out = in_blocks(docs, benchmark_blocks(benchmark, size, item_id, item_text), probe, "benchmark")
    # The matches in order of place; count words that no earlier match has.
    covered = F.aggregate(
        F.array_sort(found), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, m: F.struct(F.greatest(a["end"], m["doc_word"] + m["n_words"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), m["doc_word"] + m["n_words"] - F.greatest(a["end"], m["doc_word"]))).alias("n")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_hit", "matches", "contaminated")]
    out = out.select(*kept, "n_words", F.array_sort(found).alias("matches"), covered["n"].cast("long").alias("n_hit"))
    least = F.lit(str(share)).cast("decimal(12,10)") * F.col("n_words").cast("decimal(20,0)")
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least))
