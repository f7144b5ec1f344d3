"""Text functions: Unicode strip, transcript normalisation, word splitting,
error-category predicates and the 13a tokenizer used by BLEU.

Python's ``str.strip()``/``str.split()`` treat 29 characters as whitespace,
Spark's ``trim`` only the space.  The set is derived once from the rule
(``str.isspace``) and used both as a literal trim set and as a regex class.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python considers whitespace (str.isspace), in code-point order.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())
# As ranges: a regex tests a character against each part of its class.
_FIRST = [c for c in WHITESPACE if chr(ord(c) - 1) not in WHITESPACE]
_LAST = [c for c in WHITESPACE if chr(ord(c) + 1) not in WHITESPACE]
WS_CLASS = "[" + "".join(f"\\x{{{ord(a):x}}}-\\x{{{ord(b):x}}}" for a, b in zip(_FIRST, _LAST)) + "]"

# Values the CSV hand-over files read as missing (pandas' default NA tokens).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove leading and trailing whitespace as ``str.strip()`` does."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def empty_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def strip_or_null(c) -> Column:
    """Stripped text; an empty result becomes null."""
    return empty_to_null(py_strip(c))


def split_ws(c) -> Column:
    """Words of a text as ``str.split()`` gives them (runs of whitespace)."""
    return F.filter(F.split(col_of(c), WS_CLASS + "+"), lambda w: w != "")


def word_count(c) -> Column:
    return F.size(split_ws(c))


def normalize_transcript(c) -> Column:
    """Lower case, drop Unicode punctuation (category P), fold runs of two or
    more whitespace characters into one space, strip.  Symbols such as $ + €
    stay; a lone tab inside the text survives."""
    x = F.lower(col_of(c))
    x = F.regexp_replace(x, r"\p{P}", "")
    x = F.regexp_replace(x, WS_CLASS + "{2,}", " ")
    return py_strip(x)


def split_spaces(c) -> Column:
    """Words split on single spaces, empty pieces dropped (scoring words)."""
    return F.filter(F.split(col_of(c), " "), lambda w: w != "")


# Error-category predicates on raw reference text.
def is_noise(c) -> Column:
    return col_of(c).rlike(r"[\(\[\)\]]")


def has_digit(c) -> Column:
    return col_of(c).rlike(r"\p{Nd}")


def has_proper_noun(c) -> Column:
    """A run of a-z at the start or after a non-word character, one space, then
    a capital A-Z followed by a-z."""
    return col_of(c).rlike(r"(^|[^\p{L}\p{N}_])[a-z]+ [A-Z][a-z]")


def tokenize_13a(c) -> Column:
    """Tokens of the 13a scheme (case kept), as an array of strings."""
    x = col_of(c)
    x = F.replace(x, F.lit("<skipped>"), F.lit(""))
    x = F.replace(x, F.lit("-\n"), F.lit(""))
    x = F.replace(x, F.lit("\n"), F.lit(" "))
    for entity, char in (("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        x = F.replace(x, F.lit(entity), F.lit(char))
    x = F.concat(F.lit(" "), x, F.lit(" "))
    x = F.regexp_replace(x, r"([\{-\~\[-\` -\&\(-\+\:-\@\/])", " $1 ")
    x = F.regexp_replace(x, r"([^0-9])([\.,])", "$1 $2 ")
    x = F.regexp_replace(x, r"([\.,])([^0-9])", " $1 $2")
    x = F.regexp_replace(x, r"([0-9])(-)", "$1 $2 ")
    return split_ws(x)


def remove_whitespace(c) -> Column:
    return F.regexp_replace(col_of(c), WS_CLASS + "+", "")


def let(fn, *values: Column) -> Column:
    """Evaluate ``values`` once per row and pass them to ``fn`` as lambda
    variables.  Catalyst inlines column expressions into higher-order
    function bodies, where they would be re-evaluated for every element;
    binding them through a one-element ``transform`` keeps them computed once."""
    names = [f"_v{i}" for i in range(len(values))]
    bound = F.array(F.struct(*[v.alias(n) for v, n in zip(values, names)]))
    return F.element_at(F.transform(bound, lambda s: fn(*[s[n] for n in names])), 1)
