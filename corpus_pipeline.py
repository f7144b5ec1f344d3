"""From raw documents to training ids: toxic documents and boilerplate lines go,
one of each group of near duplicates stays, documents that quote the benchmark go, and
the rest is encoded.

``run(spark, folder)`` applies all stages to the folder's documents.  Every stage is
written to the shared folder in ``spark.checkpoint.dir`` and read again, so a lost
executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkcorpus.llm import byte_pairs, decontamination, jobs, line_dedup, near_duplicates, toxicity
from talkcorpus.llm.tables import stored


def _same_columns(out: DataFrame, docs: DataFrame) -> DataFrame:
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.3 by a tagger that learns from the labelled ones."""
    field = toxicity.train(jobs.labelled_sample(spark, docs, folder, "toxic", toxicity.COUNTED_ROWS))
    return _same_columns(toxicity.score_toxicity(docs, field).filter("toxicity < 0.3"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more share."""
    out = line_dedup.drop_common_lines(docs, min_documents=10)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _same_columns(out, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, similarity=0.8, size=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    out = decontamination.find_benchmark(docs, jobs.table(spark, folder, "benchmark"), size=13, share=0.05)
    return _same_columns(out.filter("not contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The subword ids of each document: (doc_id, ids)."""
    return byte_pairs.encode(docs.select("doc_id", "text"), jobs.tokenizer_path()).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("subword ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
