"""The stages of the corpus pipeline, one by one and as a chain, on made-up
documents with nulls, empty and repeated texts and further columns whose names clash."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from talkcorpus.llm.tables import stored

WORDS = "lamp river stone cloud paper green window table music garden silver north".split()
COLUMNS = "doc_id long, text string, n_chars long, label string, toxicity string, group_id string, n_words string, ids string, part string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(n))


def documents(spark, texts: list):
    return spark.createDataFrame([(i, t, len(t or ""), "l", "t", "g", "w", "i", "p") for i, t in enumerate(texts)], COLUMNS)


# Made up for the test: "vile" stands for the words of toxic documents.
TOXIC = [prose(i, 20) + " you vile vile creature " + prose(i + 500, 20) for i in range(40)]
CLEAN = [prose(i + 1000, 60) for i in range(80)]
QUOTED = prose(7000, 40)
ODD = [None, "", "\n\n", None, "x"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of the toxic and clean documents, and a benchmark of two items."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    labels = [(i, int(i < len(TOXIC)), 1) for i in range(len(TOXIC) + len(CLEAN))] + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", QUOTED), (None, None), ("c", "")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(df) -> dict:
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_toxic_documents_go(spark, folder):
    docs = documents(spark, TOXIC + CLEAN + ODD)
    out = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert out.columns == docs.columns
    assert texts_of(out) == {i: t for i, t in enumerate(TOXIC + CLEAN + ODD) if i >= len(TOXIC)}


def test_boilerplate_lines_go_and_lengths_follow(spark, folder):
    docs = documents(spark, [t + "\nAll rights reserved" for t in CLEAN[:12]] + ODD)
    out = corpus_pipeline.drop_boilerplate(spark, docs, folder)
    assert out.columns == docs.columns
    assert texts_of(out) == dict(enumerate(CLEAN[:12] + ODD))
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in out.collect())


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    docs = documents(spark, [*CLEAN[:3], CLEAN[0], CLEAN[1] + " end", *ODD])
    out = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert out.columns == docs.columns
    assert {0, 1, 2, 9} <= set(texts_of(out)) and not {3, 4} & set(texts_of(out))


def test_documents_that_quote_the_benchmark_go(spark, folder):
    docs = documents(spark, [CLEAN[0], CLEAN[1] + " " + QUOTED, *ODD])
    out = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert out.columns == docs.columns
    assert texts_of(out) == {i: t for i, t in enumerate([CLEAN[0], None, *ODD]) if i != 1}


def test_the_rest_is_encoded(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r["doc_id"]: r["ids"] for r in corpus_pipeline.encode(spark, documents(spark, CLEAN[:3] + ODD), folder).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(CLEAN[:3] + ODD)}


def test_all_stages_in_a_row(spark, folder, tmp_path):
    texts = TOXIC + CLEAN + [CLEAN[0], CLEAN[1] + " " + QUOTED] + ODD
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in out.collect()}
    assert out.columns == ["doc_id", "ids"]
    assert {i for i in ids if i < len(TOXIC) + len(CLEAN) + 2} == set(range(len(TOXIC), len(TOXIC) + len(CLEAN)))


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = stored(documents(spark, ["x"]).filter("doc_id < 0"), "empty")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
