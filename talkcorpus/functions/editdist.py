"""Edit distances as pure Catalyst expressions.

The time of the built-in ``levenshtein`` grows with the product of both
lengths, so the words with which both texts begin and end are left out first:
they never change the distance.

Word-level Levenshtein is computed by the built-in character ``levenshtein``:
the distinct words of one row are numbered, each word is replaced by one code
point and the two code-point strings are compared.  Up to 255 distinct words,
the code point is the number itself.  Beyond that it is shifted past the control
range and around the surrogate block, and the encoding goes through hex → binary
→ UTF-32 text, so no Python runs per row.  A row may hold up to
``MAX_DISTINCT_TOKENS`` distinct words; more raises an error rather than
giving a wrong count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, let

_BASE = 0x100          # first code point used for word numbers
_SURROGATES = 0xD800   # start of the block that must be skipped
_SKIP = 0x800          # size of the surrogate block
_MAX_CHR = 0xFF        # greatest code point that ``chr`` gives
MAX_DISTINCT_TOKENS = 0x10FFFF - _BASE - _SKIP


def _without_common_start(x: Column, y: Column) -> Column:
    """Struct (x, y) of both arrays from their first different element on."""
    def cut(first):
        start = F.when(first == 0, F.size(x) + 1).otherwise(first).cast("int")
        return F.struct(F.slice(x, start, F.size(x)).alias("x"), F.slice(y, start, F.size(y)).alias("y"))
    # The shorter array is filled up with nulls; 0 stands for equal arrays.
    return let(cut, F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False))


def differing_part(x: Column, y: Column) -> Column:
    """Struct (x, y) of both arrays without their common start and end, in reverse order."""
    return let(lambda rest: _without_common_start(F.reverse(rest["x"]), F.reverse(rest["y"])),
               let(_without_common_start, x, y))


def _characters(tokens: Column, vocab: Column) -> Column:
    return F.array_join(F.transform(tokens, lambda w: F.chr(F.array_position(vocab, w))), "")


def _code_points(tokens: Column, vocab: Column) -> Column:
    def hex8(w):
        cp = F.array_position(vocab, w) + (_BASE - 1)
        cp = F.when(cp >= _SURROGATES, cp + _SKIP).otherwise(cp)
        return F.lpad(F.hex(cp), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(tokens, hex8), "")), "UTF-32")


def token_edit_distance(a, b) -> Column:
    """Least insertions, deletions and substitutions turning array ``a`` into
    array ``b`` (string elements compared exactly)."""
    def with_vocab(x, y, vocab):
        return (F.when(F.size(vocab) <= _MAX_CHR, F.levenshtein(_characters(x, vocab), _characters(y, vocab)))
                 .when(F.size(vocab) <= MAX_DISTINCT_TOKENS, F.levenshtein(_code_points(x, vocab), _code_points(y, vocab)))
                 .otherwise(F.raise_error(F.lit("more distinct tokens in one row than the edit distance supports"))))

    def compare(part):
        return let(lambda vocab: with_vocab(part["x"], part["y"], vocab), F.array_distinct(F.concat(part["x"], part["y"])))
    return let(compare, let(differing_part, col_of(a), col_of(b)))


def char_edit_distance(a, b) -> Column:
    """Levenshtein distance over code points."""
    def text(words):
        # Each word with the space after it, so that a lost word counts its space.
        return F.array_join(F.concat(F.reverse(words), F.array(F.lit(""))), " ")
    return let(lambda part: F.levenshtein(text(part["x"]), text(part["y"])),
               let(differing_part, F.split(col_of(a), " "), F.split(col_of(b), " ")))
