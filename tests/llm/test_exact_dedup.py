"""Groups of equal texts against plain Python."""

from __future__ import annotations

import collections
import hashlib

import pytest

from talkcorpus.llm import exact_dedup

GONE = str.maketrans("", "", " \t\n\x0b\x0c\r")
# Made up for the test: copies with other white space, nulls, ties, and a text that most rows have.
TEXTS = ["a b c", "abc", " a\tb\r\nc ", None, "", " \n", "a\xa0bc", "É 漢", "É漢"] + ["same  text", "same text"] * 40 + ["x" * 5000] * 3 + [f"own {i % 50}" for i in range(90)]


def expected(rows: list[tuple]) -> collections.Counter:
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(GONE)].append((-len(text or ""), doc_id is not None, doc_id or 0, doc_id))
    return collections.Counter(
        (doc_id, min(g)[3], len(g), doc_id == min(g)[3], hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items() for *_, doc_id in g)


@pytest.mark.parametrize("bucket_bytes, key_bits", [(1 << 20, 64), (200, 64), (200, 3), (1 << 20, 0 + 1)])
def test_equal_texts_form_groups(spark, bucket_bytes, key_bits):
    """Also with buckets that must split and overflow, and with keys that many texts share by chance."""
    rows = [(500 - i, t) for i, t in enumerate(TEXTS)] + [(None, "a bc"), (None, "abc"), (500, "a b c")]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, page int, body string").repartition(3)
    got = exact_dedup.equal_texts(docs, bucket_bytes=bucket_bytes, key_bits=key_bits)
    assert collections.Counter(tuple(r) for r in got.collect()) == expected(rows)


def test_the_directory_splits_until_buckets_fit(spark):
    cells = spark.createDataFrame([(c << 12, 10) for c in range(16)] + [(5, 900)], "cell int, size long")
    found = {r["cell"]: (r["bucket"], r["pages"]) for r in exact_dedup.directory(cells, 40).collect()}
    # Four cells of ten fit together, which two bits tell apart; a cell of 900 has no bit left to split.
    assert found[15 << 12] == found[12 << 12] == (0b111, 1)
    assert found[5] == ((1 << 16) + 5, 23)
    assert len({b for b, _ in found.values()}) > 4


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b", 1), (2, "ab", 2), (3, "a b", 1), (4, None, 3), (5, "", 4), (None, "c", 5)], "doc_id long, text string, kept_id int")
    got = exact_dedup.drop_equal_texts(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(3, "a b", 1), (4, None, 3), (None, "c", 5)], key=str)
    assert exact_dedup.drop_equal_texts(docs.limit(0)).count() == 0 and exact_dedup.equal_texts(docs.limit(0)).count() == 0


def test_no_python_runs(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = exact_dedup.equal_texts(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
