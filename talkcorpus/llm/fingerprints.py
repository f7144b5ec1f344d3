"""Context-triggered fingerprints: short signatures that stay alike while a text
is edited.

A rolling hash over 7 bytes decides where a chunk ends, so an edit changes only the
chunks around it.  Each chunk gives one letter.  The block size (how rare chunk
ends are) doubles until 64 letters are enough; a second signature at the next
size makes texts comparable whose sizes are one step apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import BYTES, U64, mix, span_hashes, text_bytes
from .tables import with_columns

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
LENGTH = 64
WINDOW = 7
BLOCK = 1 << 20


def triggers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Possible chunk ends: the place after them, their text and their rank.  An end of
    rank r counts for all block sizes up to 2**r."""
    # Ends much too frequent for a long text are left out at once.
    least = np.maximum(np.log2(np.maximum(np.diff(offsets), 1) / LENGTH).astype(np.int64) - 4, 0)
    places, texts, ranks = [], [], []
    for begin in range(0, len(data), BLOCK):
        part = np.concatenate([np.zeros(WINDOW - 1, np.uint8), data[:BLOCK]]) if not begin else data[begin - WINDOW + 1:begin + BLOCK]
        seen = part[WINDOW - 1:].astype(U64)
        for back in range(1, WINDOW):
            seen |= part[WINDOW - 1 - back:len(part) - back].astype(U64) << U64(8 * back)
        seen = mix(seen)
        rank = np.bitwise_count((seen & (~seen + U64(1))) - U64(1)).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(begin, begin + len(seen)), side="right") - 1
        # The first bytes of a text see the end of the text before it, so they end no chunk.
        kept = np.flatnonzero((rank >= least[text]) & (np.arange(begin, begin + len(seen)) - offsets[text] >= WINDOW - 1))
        places.append(kept + begin + 1)
        texts.append(text[kept])
        ranks.append(rank[kept])
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else empty for x in (places, texts, ranks))


def fingerprints(column: pa.Array) -> list[str]:
    """``size:signature:signature at twice the size`` of each text."""
    data, offsets = text_bytes(column)
    place, text, rank = triggers(data, offsets)
    counts = np.bincount(text * 65 + rank, minlength=65 * len(column)).reshape(-1, 65)
    # Chunk ends of rank r and more; the first block size with few enough of them.
    above = counts[:, ::-1].cumsum(1)[:, ::-1]
    least = np.maximum(np.log2(np.maximum(np.diff(offsets), 1) / LENGTH).astype(np.int64) - 4, 0)
    size = np.argmax((above < LENGTH) & (np.arange(65) >= least[:, None]), 1)
    signed = []
    for step in (0, 1):
        ends = place[rank >= size[text] + step]
        starts = np.unique(np.concatenate([offsets[:-1], ends]))
        starts = starts[starts < len(data)]
        letters = LETTERS[(span_hashes(data, starts, np.append(starts[1:], len(data)), values=BYTES)[0] >> U64(58)).astype(np.int64)].tobytes().decode() if len(starts) else ""
        cuts = np.searchsorted(starts, offsets)
        signed.append([letters[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
    return [f"{s}:{a}:{b}" for s, a, b in zip(size, *signed)]


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Insertions, deletions and replacements between the strings of each row,
    all rows at once."""
    def padded(strings: list[str], fill: int) -> np.ndarray:
        width = max(map(len, strings), default=0)
        return np.frombuffer("".join(s.ljust(width, chr(fill)) for s in strings).encode(), np.uint8).reshape(len(strings), width)

    a, b = padded(left, 1), padded(right, 2)
    size_a, size_b = np.array(list(map(len, left))), np.array(list(map(len, right)))
    across = np.arange(b.shape[1] + 1, dtype=np.int16)
    row = np.broadcast_to(across, (len(left), len(across)))
    out, every = np.where(size_a == 0, size_b, 0), np.arange(len(left))
    for i in range(a.shape[1]):
        best = np.minimum(row + 1, i + 1 + across[-1] + 1)
        best[:, 1:] = np.minimum(best[:, 1:], row[:, :-1] + (a[:, i:i + 1] != b))
        # An insertion costs one for each letter to the left.
        row = np.minimum.accumulate(best - across, axis=1) + across
        out = np.where(size_a == i + 1, row[every, size_b], out)
    return out


def likenesses(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """How alike fingerprints are, 0 to 1: by edit distance between signatures of
    the same block size; 0 if they have none, or one is null."""
    best = np.zeros(len(left))
    a, b = ([(x or "-9::").split(":") for x in side] for side in (left, right))
    steps = np.array([int(y[0]) - int(x[0]) for x, y in zip(a, b)])
    known = np.array([x is not None and y is not None for x, y in zip(left, right)], bool)
    for step, i, j in ((0, 1, 1), (0, 2, 2), (1, 2, 1), (-1, 1, 2)):
        rows = np.flatnonzero((steps == step) & known)
        x, y = [a[r][i] for r in rows], [b[r][j] for r in rows]
        longest = np.maximum([max(len(p), len(q)) for p, q in zip(x, y)], 1) if len(rows) else np.ones(0)
        best[rows] = np.maximum(best[rows], 1 - edit_distances(x, y) / longest)
    return best


def fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text.  Equal texts have equal ones; null
    counts as empty."""
    at = docs.columns.index(text)
    return with_columns(docs, f"`{out}` string", lambda piece: [pa.array(fingerprints(piece.column(at)), pa.string())], text)


def compare(pairs: DataFrame, left: str, right: str, out: str = "likeness") -> DataFrame:
    """Add how alike the fingerprints in two columns are (0 to 1)."""
    a, b = pairs.columns.index(left), pairs.columns.index(right)
    return with_columns(pairs, f"`{out}` double", lambda piece: [pa.array(likenesses(piece.column(a).to_pylist(), piece.column(b).to_pylist()))], left)
