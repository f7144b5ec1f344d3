"""Column functions: Unicode strip, normaliser, word counts, category
predicates, 13a tokens, edit distances and subtitle stamps."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talkcorpus.functions.editdist import char_edit_distance, differing_part, token_edit_distance
from talkcorpus.functions.text import (has_digit, has_proper_noun, is_noise, normalize_transcript,
                                       py_strip, split_spaces, tokenize_13a, word_count)


def one(spark, col, *values, schema="a string"):
    df = spark.createDataFrame([values], schema)
    return df.select(col.alias("r")).first()["r"]


def test_py_strip_matches_python(spark):
    samples = ["  hello\t\r", "\x1c\x1fx y　", "", "   ", " a ", "a b"]
    df = spark.createDataFrame([(s,) for s in samples], "a string")
    got = [r["r"] for r in df.select(py_strip("a").alias("r")).collect()]
    assert got == [s.strip() for s in samples]


def test_normalize_transcript_vector(spark):
    text = "L'Été, c'est « bien » — à 3$ + 5€"
    assert one(spark, normalize_transcript(F.col("a")), text) == "lété cest bien à 3$ + 5€"


def test_normalize_keeps_lone_tab_and_folds_runs(spark):
    assert one(spark, normalize_transcript(F.col("a")), "  A\tb   c  ") == "a\tb c"


def test_word_count_python_split(spark):
    text = " un deux\t trois \n"
    assert one(spark, word_count(F.col("a")), text) == len(text.split())


def test_category_predicates(spark):
    df = spark.createDataFrame([("je suis allé à Paris",), ("voir paris Paul",), ("(Rires) oui",),
                                ("le 3 mai",), ("éa Paul",), ("٣ apples",)], "a string")
    got = [tuple(r) for r in df.select(is_noise("a"), has_digit("a"), has_proper_noun("a")).collect()]
    assert got == [(False, False, False), (False, False, True), (True, False, False),
                   (False, True, False), (False, False, False), (False, True, False)]


def test_tokenize_13a_vector(spark):
    text = "It's 3,5 km - e.g. 10-12% (a/b) «x»."
    got = one(spark, tokenize_13a(F.col("a")), text)
    assert "|".join(got) == "It's|3,5|km|-|e|.|g|.|10|-|12|%|(|a|/|b|)|«x»|."


def test_word_error_vectors(spark):
    df = spark.createDataFrame([("le chat est là", "le chien est là bas"), ("a b c d", ""),
                                ("a b c", "c a b")], "r string, h string")
    got = [tuple(r) for r in df.select(
        token_edit_distance(split_spaces("r"), split_spaces("h")),
        F.size(split_spaces("r"))).collect()]
    assert got == [(2, 4), (4, 4), (2, 3)]


def naive_edit(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from(["a", "b", "é", "c", "dd", "x"]), max_size=12),
                          st.lists(st.sampled_from(["a", "b", "é", "c", "dd", "y"]), max_size=12)),
                min_size=1, max_size=20))
def test_token_edit_distance_equals_naive(spark, pairs):
    df = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs], "r string, h string")
    got = [r[0] for r in df.select(token_edit_distance(split_spaces("r"), split_spaces("h"))).collect()]
    assert got == [naive_edit(a, b) for a, b in pairs]


def test_edit_distance_many_distinct_words(spark):
    # Far more distinct words than fit in the surrogate-free lower planes.
    rnd = random.Random(7)
    a = [f"w{rnd.randrange(70000)}" for _ in range(300)]
    b = a[:150] + [f"v{i}" for i in range(10)] + a[160:]
    df = spark.createDataFrame([(" ".join(a), " ".join(b))], "r string, h string")
    assert df.select(token_edit_distance(split_spaces("r"), split_spaces("h"))).first()[0] == naive_edit(a, b)


def test_edit_distance_many_different_words(spark):
    a, b = [f"w{i}" for i in range(300)], [f"v{i}" for i in range(280)] + ["w7", "w9"]
    df = spark.createDataFrame([(" ".join(a), " ".join(b))], "r string, h string")
    assert df.select(token_edit_distance(split_spaces("r"), split_spaces("h"))).first()[0] == naive_edit(a, b)


def test_only_the_differing_part_is_compared(spark):
    df = spark.createDataFrame([("a b c d e", "a b x y d e"), ("a b", "a b"), ("a a a", "a a"), ("", "a")], "r string, h string")
    parts = df.select(differing_part(F.split("r", " "), F.split("h", " ")).alias("p")).select("p.x", "p.y")
    assert [tuple(r) for r in parts.collect()] == [(["c"], ["y", "x"]), ([], []), (["a"], []), ([""], ["a"])]


def test_char_edit_distance_with_common_start_and_end(spark):
    texts = ["", " ", "a", " a", "a ", "a b", "a  b", "a b b", "b a", "a b a", "a é a", "ab a", "a b a b a"]
    pairs = [(a, b) for a in texts for b in texts]
    df = spark.createDataFrame([*pairs, (None, "a"), ("a", None)], "a string, b string")
    got = [r[0] for r in df.select(char_edit_distance("a", "b")).collect()]
    assert got == [*[naive_edit(a, b) for a, b in pairs], None, None]


def test_char_edit_distance_counts_code_points(spark):
    assert one(spark, char_edit_distance(F.col("a"), F.col("b")), "é", "e", schema="a string, b string") == 1
