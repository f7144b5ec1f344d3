"""Word alignments within one row, as Arrow functions: differing word pairs
of a least-edit alignment, and METEOR whose words may also match by class."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALPHA, BETA, GAMMA = 0.9, 3.0, 0.5


def differing_words(ref: list[str], hyp: list[str]) -> list[tuple[str, str]]:
    """(ref word, hyp word) of every edit of a least-edit alignment, '' for the
    missing side.  Among equal alignments the choice runs from the ends
    backwards: pair the last words, else drop the reference word, else the other.
    Memory grows with the length of one text times the root of the other's."""
    while ref and hyp and ref[-1] == hyp[-1]:
        ref, hyp = ref[:-1], hyp[:-1]
    numbers: dict[str, int] = {}
    r = np.array([numbers.setdefault(w, len(numbers)) for w in ref], dtype=np.int64)
    h = np.array([numbers.setdefault(w, len(numbers)) for w in hyp], dtype=np.int64)
    steps = np.arange(len(h) + 1, dtype=np.int32)

    def table(row: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The costs after ``row`` for further reference words."""
        cost = np.empty((len(words) + 1, len(row)), dtype=np.int32)
        cost[0] = row
        for i, word in enumerate(words, 1):
            best = cost[i - 1] + 1
            best[1:] = np.minimum(best[1:], cost[i - 1, :-1] + (h != word))
            cost[i] = np.minimum.accumulate(best - steps) + steps
        return cost

    # Of the cost table, only the first row of each part is kept; the way back computes one part at a time again.
    part = max(1, int(len(r) ** 0.5))
    heads = [steps]
    for begin in range(0, len(r) - part, part):
        row = heads[-1]
        for word in r[begin:begin + part]:
            row = table(row, np.array([word]))[1]
        heads.append(row)
    low, cost = len(r) + 1, None
    out, i, j = [], len(r), len(h)
    while i or j:
        if i <= low and (i or cost is None):
            low = max(0, (i - 1) // part * part)
            cost = table(heads[low // part], r[low:low + part])
        at = i - low
        if i and j and cost[at, j] == cost[at - 1, j - 1] + (r[i - 1] != h[j - 1]):
            i, j = i - 1, j - 1
            if r[i] != h[j]:
                out.append((ref[i], hyp[j]))
        elif i and cost[at, j] == cost[at - 1, j] + 1:
            i -= 1
            out.append((ref[i], ""))
        else:
            j -= 1
            out.append(("", hyp[j]))
    return out


@F.pandas_udf(T.ArrayType(T.StructType().add("ref_word", T.StringType()).add("hyp_word", T.StringType())))
def word_differences(ref: pd.Series, hyp: pd.Series) -> pd.Series:
    """``differing_words`` of two texts whose words are parted by single spaces."""
    return pd.Series([[{"ref_word": a, "hyp_word": b} for a, b in differing_words(
        [w for w in r.split(" ") if w], [w for w in h.split(" ") if w])] for r, h in zip(ref, hyp)], dtype=object)


def meteor_by_class(hyp: list[str], ref: list[str], classes: dict[str, set]) -> float:
    """Sentence METEOR: equal words match first, then free words that share a
    class; both passes go from the last hypothesis word to the first, each word
    taking the last free match."""
    places: dict[str, list[int]] = {}
    for j, w in enumerate(ref):
        places.setdefault(w, []).append(j)
    at = [-1] * len(hyp)
    for i in range(len(hyp) - 1, -1, -1):
        if places.get(hyp[i]):
            at[i] = places[hyp[i]].pop()
    free: dict[object, list[int]] = {}
    for j in sorted(j for js in places.values() for j in js):
        for c in classes.get(ref[j], ()):
            free.setdefault(c, []).append(j)
    taken: set[int] = set()
    for i in range(len(hyp) - 1, -1, -1):
        if at[i] < 0:
            for c in classes.get(hyp[i], ()):
                while free.get(c) and free[c][-1] in taken:
                    free[c].pop()
            last = max((free[c][-1] for c in classes.get(hyp[i], ()) if free.get(c)), default=-1)
            if last >= 0:
                at[i] = last
                taken.add(last)
    m = sum(j >= 0 for j in at)
    if not m:
        return 0.0
    chunks = sum(j >= 0 and (i == 0 or at[i - 1] < 0 or at[i - 1] != j - 1) for i, j in enumerate(at))
    p, r = m / len(hyp), m / len(ref)
    return (1 - GAMMA * (chunks / m) ** BETA) * p * r / (ALPHA * p + round(1 - ALPHA, 12) * r)


@F.pandas_udf(T.DoubleType())
def meteor_with_classes(hyp: pd.Series, ref: pd.Series, classes: pd.Series) -> pd.Series:
    """``meteor_by_class`` over word arrays; ``classes`` holds (word, class) pairs
    as an array of structs."""
    def one(h, r, pairs):
        table: dict[str, set] = {}
        for x in pairs if pairs is not None else ():
            table.setdefault(x["word"], set()).add(x["class"])
        return meteor_by_class(list(h), list(r), table)
    return pd.Series([one(*x) for x in zip(hyp, ref, classes)], dtype="float64")
