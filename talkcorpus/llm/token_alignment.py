"""Which tokens of two tokenizers stand for the same characters.

Both tokenizers split the whole text.  Where their tokens end, counted in bytes, tells which
tokens meet: the ends of a whole batch of texts are merged as sorted arrays.

One tokenizer is a byte-level file of the ``tokenizers`` library, the other a SentencePiece
model.  Both contents travel to the tasks with the plan.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import lists, ranges, text_bytes
from .byte_pairs import Encoder, Vocabulary
from .tables import light_batches, stored, with_columns

#: Bytes of text that are aligned at once.
PIECE_BYTES = 1_000_000
#: At most so many of the most frequent links are sent to all tasks.
COMMON_LINKS = 100_000


class Pieces:
    """A SentencePiece model, with the bytes that each piece stands for."""

    def __init__(self, content: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        n = self.model.get_piece_size()
        spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(self.model.id_to_piece(list(range(n))))]
        self.sizes = np.array([len(b) for b in spelled], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = self.model.encode(texts.to_pylist(), num_threads=1)
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


def id_digits(ids: int) -> np.ndarray:
    """The decimal digits of the numbers below ``ids`` as ASCII, one row each, with
    zero bytes before them and one after them."""
    width = len(str(ids))
    value = np.arange(ids)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    digits = np.where(value > 0, value % 10 + ord("0"), 0)
    digits[0, -1] = ord("0")
    return np.pad(digits, [(0, 0), (0, 1)]).astype(np.uint8)


class Aligned(NamedTuple):
    """The groups of each text as ``a1,a2|b1;a3|b2``, their number, the number of its links, and
    the links of all texts in a row: pairs of ids that have a byte in common, the first times 2**32
    plus the second."""

    groups: pa.Array
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray


class Aligner:
    """Splits texts by both tokenizers and finds which tokens meet."""

    def __init__(self, tokenizer: str, model: bytes):
        self.one, self.other = Encoder(Vocabulary(tokenizer)), Pieces(model)
        # Strings of special tokens are ordinary text here.
        self.one.added = None
        self.written = id_digits(max(len(self.one.vocabulary.sizes), len(self.other.sizes)))
        self.widths = (self.written > 0).sum(1)

    def tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both tokenizers and how many each text has; none for
        texts whose bytes one of the two does not give back."""
        written = [" " + t if t else "" for t in texts.to_pylist()]
        data, offsets = text_bytes(pa.array(written, pa.string()))
        raw, good, found = data.tobytes(), np.diff(offsets) > 0, []
        for side, column in ((self.one, pa.array(written, pa.string())), (self.other, texts.fill_null(""))):
            ids, counts = side.encode(column)
            spelling = side.vocabulary if side is self.one else side
            sizes = spelling.sizes[ids]
            spelled = spelling.letters[ranges(spelling.begins[ids], sizes)].tobytes()
            upto = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
            good &= [spelled[x:y] == raw[u:v] for x, y, u, v in zip(upto[:-1].tolist(), upto[1:].tolist(), offsets[:-1].tolist(), offsets[1:].tolist())]
            found.append((ids, counts))
        return [ids[np.repeat(good, counts)].astype(np.int64) for ids, counts in found], [np.where(good, counts, 0) for _, counts in found]

    def align(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> Aligned:
        # Where the tokens of each side end, over the bytes of all texts in a row; every text ends at a shared end.
        ends = [np.cumsum(s.sizes[i]) for s, i in zip((self.one.vocabulary, self.other), ids)]
        upto = np.concatenate([[0], ends[0]])[np.concatenate([[0], np.cumsum(counts[0])])]
        marks = np.zeros((2, upto[-1] + 1), bool)
        for mark, e in zip(marks, ends):
            mark[e] = True
        every = np.flatnonzero(marks[0] | marks[1])
        # Between two neighbouring ends of either side lies one pair of tokens that meet.
        is_end = marks[:, every]
        tokens = np.cumsum(is_end, axis=1) - is_end
        both = is_end[0] & is_end[1]
        n_links = np.diff(np.searchsorted(every, upto, side="right"))
        n_groups = np.diff(np.concatenate([[0], np.cumsum(both)])[np.concatenate([[0], np.cumsum(n_links)])])
        return Aligned(self._written(ids, counts, tokens[:, both]), n_groups, n_links, ids[0][tokens[0]] << 32 | ids[1][tokens[1]])

    def _written(self, ids: list[np.ndarray], counts: list[np.ndarray], last: np.ndarray) -> pa.Array:
        """The groups of each text, written out: one row of digits and a separator for each
        token.  ``last`` has the last token of each group, for both sides."""
        sizes = np.diff(last, prepend=-1)
        # In each group the tokens of the first side come before those of the second.
        sizes = sizes.T.ravel()
        first = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        closing = np.cumsum(sizes) - 1
        token = np.empty(len(first), np.int64)
        token[first], token[~first] = ids
        rows = self.written[token]
        separators = np.full(len(rows), ord(","), np.uint8)
        separators[closing[::2]], separators[closing[1::2]] = ord("|"), ord(";")
        # Nothing follows the last group of a text.
        upto = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        separators[upto[1:][counts[0] > 0] - 1] = 0
        rows[:, -1] = separators
        used = rows.ravel()
        widths = self.widths[token] + (separators > 0)
        offsets = np.concatenate([[0], np.cumsum(widths)])[upto]
        return pa.LargeStringArray.from_buffers(len(counts[0]), pa.py_buffer(offsets), pa.py_buffer(used[used != 0])).cast(pa.string())


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_model: str, text: str = "text") -> DataFrame:
    """Add how the tokens of both tokenizers match in each whole text.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` that of the groups between
    ends that both share, ``groups`` the groups themselves as ``a1,a2|b1;a3|b2,b3``, and ``n_links``
    the number of token pairs with a byte in common.  ``links`` has each different pair of ids once
    (the first id times 2**32 plus the second), and ``times`` how often it occurs.
    The text is read with a space before it.  Texts that are null or empty, or that a tokenizer
    changes, have no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(piece_model, "rb") as g:
        contents = f.read(), g.read()
    at, aligner = docs.columns.index(text), []

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        if not aligner:
            aligner.append(Aligner(*contents))
        ids, counts = aligner[0].tokens(piece.column(at))
        found = aligner[0].align(ids, counts)
        n_links = found.n_links
        # Sorted by text and link, equal links are neighbours.
        owner = np.repeat(np.arange(len(n_links)), n_links)
        order = np.lexsort([found.links, owner])
        owner, links = owner[order], found.links[order]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(links, prepend=-1) != 0))
        sizes = np.bincount(owner[new], minlength=len(n_links))
        return [pa.array(x.astype(np.int64)) for x in (*counts, found.n_groups, n_links)] + [
            found.groups, lists(pa.array(links[new]), sizes), lists(pa.array(np.diff(new, append=len(links)).astype(np.int32)), sizes)]

    return with_columns(docs, "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>", compute, text, size=PIECE_BYTES)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` and ``times`` by how usual the links of each row are.

    A link's count is the number of rows that have it.  ``n_best`` is how many of a row's links have
    the highest count that their first id has with any partner, ``count_sum`` the sum of all their counts.

    A few links make up most of all text.  Those with more than 1 / COMMON_LINKS of all
    entries, at most COMMON_LINKS, are looked up within the rows; only the others are joined.
    """
    row = "aligned_row"
    rows = stored(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = stored(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "links")
    first = F.shiftright("link", 32)
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("highest"))
    rated = stored(counts.withColumn("a", first).join(F.broadcast(highest), "a").select("link", "n", (F.col("n") == F.col("highest")).alias("best")), "rated")
    total = rated.agg(F.sum("n")).first()[0] or 0
    common = rated.filter(F.col("n") > total / COMMON_LINKS).orderBy("link").toArrow()
    sent = rows.sparkSession.sparkContext.broadcast([common[c].to_numpy().astype(np.int64) for c in ("link", "n", "best")])

    def look_up(batches):
        known, n, best = sent.value
        for batch in batches:
            column = batch.column(1)
            links, times = column.flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            sizes = np.diff(column.offsets.to_numpy())
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            hit = known[at] == links if len(known) else np.zeros(len(links), bool)
            upto = np.concatenate([[0], np.cumsum(sizes)])
            found = []
            for value in (best, n):
                part = np.zeros(len(links), np.int64)
                part[hit] = value[at[hit]] * times[hit]
                found.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(part)])[upto])))
            left = np.diff(np.concatenate([[0], np.cumsum(~hit)])[upto])
            yield pa.RecordBatch.from_arrays([batch.column(0), *found, lists(pa.array(links[~hit]), left), lists(pa.array(times[~hit]), left)], ["row", "n_best", "count_sum", "links", "times"])

    seen = stored(light_batches(rows.select(row, "links", "times")).mapInArrow(look_up, "row long, n_best long, count_sum long, links array<long>, times array<long>"), "seen")
    rare = seen.select("row", F.inline(F.arrays_zip("links", "times")).alias("link", "times")).join(rated, "link")
    rare = rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    sums = rare.unionByName(seen.select("row", "n_best", "count_sum")).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links", "times", "n_best", "count_sum").join(sums.withColumnRenamed("row", row), row).drop(row)
