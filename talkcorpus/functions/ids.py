"""Token-id array helpers (pad 0, unknown 1, start 2, end 3, ignore −100)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

PAD, UNK, BOS, EOS, IGNORE = 0, 1, 2, 3, -100
SPECIAL_PIECES = ["<pad>", "<unk>", "<s>", "</s>"]


def wrap_ids(ids) -> Column:
    return F.concat(F.array(F.lit(BOS)), col_of(ids), F.array(F.lit(EOS)))


def truncate_ids(ids, max_len: int) -> Column:
    """At most ``max_len`` ids; a cut sequence keeps its end marker."""
    c = col_of(ids)
    return F.when(F.size(c) > max_len,
                  F.concat(F.slice(c, 1, max_len - 1), F.array(F.lit(EOS)))).otherwise(c)


def strip_special_ids(ids) -> Column:
    return F.filter(col_of(ids), lambda x: ~x.isin(PAD, BOS, EOS))


def pad_ids(ids, length, pad: int = PAD) -> Column:
    c = col_of(ids)
    return F.concat(c, F.array_repeat(F.lit(pad), F.greatest(col_of(length) - F.size(c), F.lit(0))))


def mask_padding(ids) -> Column:
    return F.transform(col_of(ids), lambda x: F.when(x == PAD, F.lit(IGNORE)).otherwise(x))


def unmask_labels(ids) -> Column:
    return F.transform(col_of(ids), lambda x: F.when(x == IGNORE, F.lit(PAD)).otherwise(x))


def argmax_index(scores) -> Column:
    """0-based index of the largest value, lowest index on ties."""
    c = col_of(scores)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")
