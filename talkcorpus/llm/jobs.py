"""The text preparation steps applied to a folder of tables.

Each job takes a session and a folder with ``documents.parquet`` (and the
other tables it names) and returns one row per document.  Texts are returned as
SHA-256 digests, so that results can be compared and stored cheaply; the
operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_pairs, chat_tree, conversation_repair, decontamination, exact_dedup, language, line_dedup, near_duplicates, quality, substring_dedup, token_alignment, toxicity
from . import fingerprints as prints
from .tables import bounded_sample, fold_of, stored

TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names: by default the byte-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that a
    document with a smaller id has too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    out = substring_dedup.drop_repeated_passages(docs, window=50)
    return out.select("doc_id", "n_words", "n_removed", digest(F.col("kept_text")).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of 13 words that the
    benchmark has too, and whether these are a twentieth of the document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    out = decontamination.find_benchmark(docs, table(spark, folder, "benchmark"), size=13, share=0.05)
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), F.isnotnull)))
    return out.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                      digest(F.array_join(items, ",")).alias("items_sha256"), "contaminated")


def near_duplicates_of(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to: texts of which
    0.8 or more is the same, in runs of five words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, similarity=0.8, size=5)


def labelled(spark: SparkSession, docs: DataFrame, folder: str, label: str) -> DataFrame:
    """(doc_id, text, label) of the documents that have this label."""
    labels = table(spark, folder, "labels").filter(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(labels, "doc_id")


def labelled_sample(spark: SparkSession, docs: DataFrame, folder: str, label: str, most: int, held_out: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of about ``most`` documents that have this label, or
    all if there are fewer.  The labels are sampled first; as few as they are, they go
    to the documents, and no text is shuffled."""
    labels = table(spark, folder, "labels").filter(F.col(label).isNotNull())
    picked = bounded_sample(labels.filter(~held_out) if held_out is not None else labels, "doc_id", most)
    return stored(docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", F.col(label).alias("label"))), "doc_id"), "labelled")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality.  Every fifth document by the
    hash of its id is held out from learning."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), fold_of("doc_id", 5) == 0
    machine = quality.train(labelled(spark, docs, folder, "quality").filter(~held_out))
    out = quality.score_quality(docs, machine).withColumnRenamed("quality", "score")
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document.  Every third document by the hash of its
    id is held out from learning."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text", "lang"), fold_of("doc_id", 3) == 1
    out = language.identify(docs.select("doc_id", "text"), language.train(docs.filter(~held_out)))
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_unsure")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic.  Every fourth document by the hash of
    its id is held out from learning."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), fold_of("doc_id", 4) == 2
    field = toxicity.train(labelled_sample(spark, docs, folder, "toxic", toxicity.COUNTED_ROWS, held_out))
    out = toxicity.score_toxicity(docs, field)
    return out.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def compared_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike it is to
    that version and to the document ``next_id``: from rows of (doc_id, next_id,
    text, edited)."""
    signed = prints.fingerprint(prints.fingerprint(versions, "text", "fingerprint"), "edited", "edited_fingerprint")
    signed = stored(signed.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), digest(F.col("edited")).alias("edited_sha256"),
                                  "fingerprint", "edited_fingerprint"), "fingerprints")
    pairs = signed.join(signed.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")), "next_id")
    out = prints.compare(prints.compare(pairs, "fingerprint", "edited_fingerprint", "near_edited"), "fingerprint", "next_fingerprint", "near_next")
    return out.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def packed_conversations(rows: DataFrame) -> DataFrame:
    """Conversations packed as prefix trees with token positions, and each one read back from its pack."""
    out = chat_tree.read_conversations(chat_tree.tokenize_packs(chat_tree.pack_conversations(rows), tokenizer_path()))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
                      F.length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"), "formatted_chars", "n_tokens")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that ten documents share."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    out = line_dedup.drop_common_lines(docs, min_documents=10)
    return out.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as subword ids, and read back from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    out = byte_pairs.decode(byte_pairs.encode(docs, tokenizer_path()).drop("text"), tokenizer_path())
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def matched_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer match those of a SentencePiece
    model in each document, and how usual these matches are in all documents."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = token_alignment.align_tokens(docs, tokenizer_path(), tokenizer_path(PIECES))
    groups = F.when(F.col("groups") == "", "").otherwise(digest(F.col("groups")))
    out = token_alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups.alias("groups_sha256"), "links", "times"))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one of it stays."""
    return exact_dedup.equal_texts(table(spark, folder, "documents").select("doc_id", "text"))


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of the ``conversations`` (conv_id), of which
    ``rows`` has the turns, and what its repair took.  One without turns is sound."""
    found = conversation_repair.audit_repairs(conversation_repair.repair_conversations(rows)).withColumnRenamed("conv_id", "found_id")
    every = conversations.select("conv_id").distinct()
    counts = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.join(found, every["conv_id"].eqNullSafe(found["found_id"]), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", digest(F.lit(""))).alias("repaired_sha256"))
