"""Where phrases are spoken: search in the running words of each talk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import let, normalize_transcript, split_ws
from .ordering import number_by_range

#: Words of a talk that are searched together.
BLOCK = 4096
_ORDER = ["start_time", "segment_id", "end_time", "text_fr", "split", "wav_path"]


def spoken_words(asr: DataFrame) -> DataFrame:
    """(talk_id, pos, word, segment_id, start_time): the normalised words of each talk,
    numbered from 0 through all its segments in the order of their start.  Repeated
    rows count once; rows without a start have no place and are left out."""
    rows = (asr.filter(F.col("start_time").isNotNull()).distinct()
            .withColumn("words", split_ws(normalize_transcript("text_fr"))).withColumn("n_words", F.size("words")))
    placed = number_by_range(rows, ["talk_id"], _ORDER, out="begin", size="n_words")
    return placed.select("talk_id", "begin", "segment_id", "start_time", F.posexplode("words").alias("i", "word")).select(
        "talk_id", (F.col("begin") + F.col("i")).alias("pos"), "word", "segment_id", "start_time")


def find_phrases(words: DataFrame, phrases: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per phrase, talk and segment in which it begins: how often, and the first start.

    ``phrases`` (phrase) are normalised as the words are; only whole words match, and a
    phrase may end in a later segment.  Talks are searched in blocks of words, each with the
    first words of the next one, so a talk of any length spreads over tasks."""
    wanted = phrases.select(split_ws(normalize_transcript("phrase")).alias("w")).filter(F.size("w") > 0).select(
        F.array_join("w", " ").alias("phrase"), F.size("w").alias("n")).distinct()
    # As many as there are lengths of phrases.
    lengths = sorted(r[0] for r in wanted.select("n").distinct().collect()) or [1]
    reach, block = lengths[-1] - 1, max(block, lengths[-1])
    own = F.floor(F.col("pos") / block)
    shared = (F.col("pos") % block < reach) & (own > 0)
    runs = (words.withColumn("block", F.explode(F.when(shared, F.array(own, own - 1)).otherwise(F.array(own))))
            .groupBy("talk_id", "block").agg(F.collect_list(F.struct("pos", "word", "segment_id", "start_time")).alias("run")))

    def said(run, n: int):
        """Each run of ``n`` words that begins in the block, with its place."""
        last = F.least(F.size(run) - n, F.lit(block - 1))
        at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(
            F.array_join(F.transform(F.slice(run, i + 1, n), lambda x: x["word"]), " ").alias("phrase"),
            F.get(run, i)["segment_id"].alias("segment_id"), F.get(run, i)["start_time"].alias("start_time")))

    found = runs.select("talk_id", F.inline(let(lambda run: F.concat(*[said(run, n) for n in lengths]), F.array_sort("run"))))
    return found.join(wanted.select("phrase"), "phrase").groupBy("phrase", "talk_id", "segment_id").agg(
        F.min("start_time").alias("start_time"), F.count(F.lit(1)).alias("n"))
