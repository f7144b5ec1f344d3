"""Texts of an Arrow column as numpy arrays: word and line spans, and their
Rabin-Karp hashes.

All functions work on UTF-8 bytes.  A separator below 0x80 never occurs
inside a longer UTF-8 sequence, so spans cut at ASCII separators are whole
characters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK = 1 << 15
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


POWERS = _powers(BASE, BLOCK)
INVERSES = _powers(pow(BASE, -1, 1 << 64), BLOCK)

BYTES = np.arange(1, 257, dtype=U64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: Byte values with A-Z folded to a-z.
FOLDED = BYTES[_LOWER]

_CODES = np.arange(256)
SPACE = (_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D))
#: Bytes of words that white space separates.
NOT_SPACE = ~SPACE
#: Bytes of words made of letters and digits; every non-ASCII byte counts as one.
ALNUM = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one offset more
    than texts).  Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the murmur3 finaliser)."""
    h = h ^ (h >> U64(33))
    h = h * U64(0xFF51AFD7ED558CCD)
    h ^= h >> U64(33)
    h *= U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray, values: np.ndarray | None = None) -> list[np.ndarray]:
    """Rabin-Karp hashes (modulo 2**64) of ``data[start:end]`` for each array
    of ends.  Starts and ends ascend.  ``values`` maps bytes to the numbers
    that are hashed; without it, ``data`` holds them itself.

    The prefix sums are made in blocks, so memory follows the spans and not
    the bytes.
    """
    marks = (starts, *ends)
    sums = [np.empty(len(m), U64) for m in marks]
    done = [0] * len(marks)
    total, scale = U64(0), U64(1)
    part = np.zeros(BLOCK + 1, U64)
    inverse_scale = np.empty(len(data) // BLOCK + 1, U64)
    with np.errstate(over="ignore"):
        for i, begin in enumerate(range(0, len(data) + 1, BLOCK)):
            block = data[begin:begin + BLOCK]
            block = block if values is None else values[block]
            np.cumsum(block * POWERS[:len(block)], out=part[1:len(block) + 1])
            for k, m in enumerate(marks):
                upto = int(np.searchsorted(m, begin + BLOCK))
                sums[k][done[k]:upto] = part[m[done[k]:upto] - begin] * scale + total
                done[k] = upto
            inverse_scale[i] = scale
            total = part[len(block)] * scale + total
            scale = scale * POWERS[-1] * U64(BASE)
        inverse_scale = _inverted(len(inverse_scale))
        back = INVERSES[starts % BLOCK] * inverse_scale[starts // BLOCK]
        return [mix((s - sums[0]) * back) for s in sums[1:]]


def _inverted(n: int) -> np.ndarray:
    """Inverses of BASE to the power of each block's first position."""
    return _powers(pow(pow(BASE, -1, 1 << 64), BLOCK, 1 << 64), n)


class Spans(NamedTuple):
    """Spans of the texts of one column: span i is ``data[starts[i]:ends[i]]``,
    those of text t are ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, values: np.ndarray = BYTES) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, values=values)[0]

    def owner(self) -> np.ndarray:
        """The text that each span is of."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_spans(column: pa.Array, inside: np.ndarray) -> Spans:
    """Runs of bytes for which ``inside`` holds; none reaches over two texts."""
    data, offsets = text_bytes(column)
    is_in = inside[data]
    begins, stops = is_in.copy(), is_in.copy()
    begins[1:] &= ~is_in[:-1]
    stops[:-1] &= ~is_in[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = is_in[edge]
    stops[edge - 1] = is_in[edge - 1]
    starts = np.flatnonzero(begins)
    return Spans(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def line_spans(column: pa.Array) -> Spans:
    """Lines between line feeds; an empty text is one empty line."""
    data, offsets = text_bytes(column)
    feeds = np.flatnonzero(data == 10)
    # A line begins at the start of each text and after each line feed.
    text_of = np.searchsorted(offsets, feeds, side="right") - 1
    first = np.arange(len(offsets)) + np.searchsorted(feeds, offsets)
    starts = np.empty(len(feeds) + len(offsets) - 1, np.int64)
    ends = np.empty_like(starts)
    starts[first[:-1]] = offsets[:-1]
    ends[first[1:] - 1] = offsets[1:]
    at = np.arange(len(feeds)) + text_of
    ends[at] = feeds
    starts[at + 1] = feeds + 1
    return Spans(data, starts, ends, first)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` spans within one text, and where each
    begins."""
    if len(hashes) < size:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    starts = np.arange(len(hashes) - size + 1)
    last_of_text = np.repeat(first[1:], np.diff(first))
    starts = starts[starts + size <= last_of_text[starts]]
    return span_hashes(hashes, starts, starts + size)[0], starts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, all in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """A list column with ``sizes[i]`` values in row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)
