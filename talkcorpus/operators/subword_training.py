"""Learn a byte-pair subword vocabulary per language with Spark aggregations.

The corpus is first reduced to its distinct words with their counts (one
map-side combined aggregation), so every later step runs over the word table,
whose size is bounded by the vocabulary of the language, not by the corpus.
Each word is an array of symbols, initially the code points of '▁' + word.

A round counts the adjacent symbol pairs of all words, weighted by the word
count, and takes the most frequent ones of each language with all their ties.  Every
pair that the next merges can make out of others lies within a run of such frequent pairs: a pair
at the edge of a run is rarer than all of them.  So the words are cut into
these runs, equal runs are counted together, and one task per language learns from the
short table of runs, one merge after the other, with an index from each pair to the runs
that hold it.  It stops where pairs outside the runs could come next.  The merges are thus
exactly those of learning one at a time over all words, however many a round takes.  Each round
rewrites the words, which are checkpointed every few rounds to cut the plan lineage.

Pieces: ids 0–3 are ``<pad> <unk> <s> </s>``; then the most frequent single
code points; then merged pieces in merge order.  A piece's score is minus its
rank, so the encoder (highest score first) applies earlier merges first.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import split_ws
from ..session import checkpoint_root
from .subwords import SPECIALS, WORD_MARK


@F.pandas_udf(T.StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode NFKC form (no built-in Spark function does it)."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


def word_table(texts: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, syms, n): distinct words of each language as symbol arrays."""
    # Outer generators with an explicit null filter: an inner one makes the
    # optimizer add a non-empty check that evaluates the array a second time.
    words = (texts.select(F.col(lang).alias("lang"), F.explode_outer(split_ws(nfkc(F.col(text)))).alias("word"))
             .filter(F.col("word").isNotNull()))
    counted = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    syms = F.regexp_extract_all(F.concat(F.lit(WORD_MARK), F.col("word")), F.lit("(?s)."), 0)
    return counted.select("lang", syms.alias("syms"), "n")


def pair_counts(words: DataFrame) -> DataFrame:
    """(lang, left, right, n): weighted counts of adjacent symbol pairs."""
    size = F.size("syms")
    pairs = F.when(size > 1, F.arrays_zip(F.slice("syms", 1, size - 1).alias("l"),
                                          F.slice("syms", 2, size - 1).alias("r")))
    return (words.select("lang", "n", F.explode_outer(pairs).alias("p")).filter(F.col("p").isNotNull())
            .groupBy("lang", F.col("p.l").alias("left"), F.col("p.r").alias("right"))
            .agg(F.sum("n").alias("n")))


def frequent_pairs(pairs: DataFrame, per_lang: int) -> dict[str, dict[tuple, int]]:
    """The best ``per_lang`` pairs of each language and the ties of the last, with their counts."""
    w = Window.partitionBy("lang").orderBy(F.desc("n"))
    best = pairs.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") <= per_lang)
    out: dict[str, dict[tuple, int]] = {}
    for r in best.select("lang", "left", "right", "n").collect():
        out.setdefault(r["lang"], {})[r["left"], r["right"]] = int(r["n"])
    return out


def joined(word: Sequence[str], left: str, right: str) -> list[str]:
    """The word with each ``left``, ``right`` as one symbol, from left to right."""
    out, i = [], 0
    while i < len(word):
        both = word[i] == left and i + 1 < len(word) and word[i + 1] == right
        out.append(left + right if both else word[i])
        i += 2 if both else 1
    return out


def frequent_runs(words: DataFrame, frequent: dict[str, dict[tuple, int]]) -> DataFrame:
    """(lang, syms, n): the longest runs of symbols whose neighbours are all frequent pairs."""
    @F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def cut(lang: pd.Series, syms: pd.Series) -> pd.Series:
        def one(pairs, word):
            runs, begin = [], 0
            for i in range(1, len(word) + 1):
                if i == len(word) or (word[i - 1], word[i]) not in pairs:
                    if i - begin > 1:
                        runs.append(word[begin:i])
                    begin = i
            return runs
        return pd.Series([one(frequent.get(l, ()), w.tolist()) for l, w in zip(lang, syms)], dtype=object)

    runs = words.select("lang", F.explode_outer(cut("lang", "syms")).alias("syms"), "n").filter(F.col("syms").isNotNull())
    return runs.groupBy("lang", "syms").agg(F.sum("n").alias("n"))


def learn_merges(runs: list[tuple[list[str], int]], least: int, most: int) -> list[tuple[str, str]]:
    """Up to ``most`` merges in order, of pairs that occur ``least`` times or more; the
    best has the highest count, then comes first.  Only runs that hold a merged pair are counted anew."""
    runs = [(list(w), n) for w, n in runs]
    counts: dict[tuple, int] = {}
    holders: dict[tuple, set[int]] = {}
    for k, (word, n) in enumerate(runs):
        for pair in zip(word, word[1:]):
            counts[pair] = counts.get(pair, 0) + n
            holders.setdefault(pair, set()).add(k)
    heap = [(-n, *pair) for pair, n in counts.items()]
    heapq.heapify(heap)
    merges: list[tuple[str, str]] = []
    while heap and len(merges) < most:
        n, left, right = heapq.heappop(heap)
        now = counts.get((left, right), 0)
        if now != -n:
            continue  # its present count stands elsewhere in the heap
        if now < least:
            break
        merges.append((left, right))
        changed = set()
        for k in holders.pop((left, right)):
            word, weight = runs[k]
            new = joined(word, left, right)
            for pair in zip(word, word[1:]):
                counts[pair] -= weight
                changed.add(pair)
            for pair in zip(new, new[1:]):
                counts[pair] = counts.get(pair, 0) + weight
                holders.setdefault(pair, set()).add(k)
                changed.add(pair)
            runs[k] = new, weight
        for pair in changed:
            if counts[pair] > 0:
                heapq.heappush(heap, (-counts[pair], *pair))
    return merges


def next_merges(words: DataFrame, per_round: int, room: dict[str, int]) -> dict[str, list[tuple[str, str]]]:
    """The merges of one round for each language that has room for more."""
    frequent = {l: p for l, p in frequent_pairs(pair_counts(words), per_round).items() if room.get(l, 0) > 0}
    least = {l: min(p.values()) for l, p in frequent.items()}

    def learn(table: pd.DataFrame) -> pd.DataFrame:
        lang = table["lang"].iloc[0]
        merges = learn_merges(list(zip(table["syms"], table["n"].tolist())), least[lang], room[lang])
        return pd.DataFrame({"lang": lang, "no": range(len(merges)), "left": [m[0] for m in merges], "right": [m[1] for m in merges]})

    out: dict[str, list] = {}
    found = frequent_runs(words, frequent).groupBy("lang").applyInPandas(learn, "lang string, no int, left string, right string")
    for r in sorted(found.collect()):
        out.setdefault(r["lang"], []).append((r["left"], r["right"]))
    return out


def apply_merges(words: DataFrame, chosen: dict[str, list]) -> DataFrame:
    """Rewrite each word with its language's merges, one after the other."""
    places: dict[str, dict[tuple, list[int]]] = {}
    for lang, merges in chosen.items():
        own = places.setdefault(lang, {})
        for i, pair in enumerate(merges):
            own.setdefault(pair, []).append(i)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def rewrite(lang: pd.Series, syms: pd.Series) -> pd.Series:
        def one(merges, word):
            done = -1
            while True:
                # The next merge that the word holds, of those after the last one.
                due = [(i, pair) for pair in zip(word, word[1:]) for i in merges.get(pair, ()) if i > done]
                if not due:
                    return word
                done, pair = min(due)
                word = joined(word, *pair)
        return pd.Series([one(places.get(l, {}), w.tolist()) for l, w in zip(lang, syms)], dtype=object)

    return words.select("lang", rewrite("lang", "syms").alias("syms"), "n")


def train_bpe(texts: DataFrame, vocab_size: int = 8000, merges_per_round: int = 64,
              checkpoint_every: int = 4, lang: str = "lang",
              text: str = "text") -> DataFrame:
    """Vocabulary per language: (lang, piece_id, piece, score), ids 0..n−1.
    ``merges_per_round`` is how many frequent pairs a round looks at; the result does not depend on it.
    Training ends at ``vocab_size`` pieces, or when every word is one piece."""
    spark = texts.sparkSession
    checkpoint_root(spark)
    words = word_table(texts, lang, text).checkpoint()
    n_special = len(SPECIALS)
    chars = (words.select("lang", F.explode("syms").alias("piece"), "n")
             .groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("lang").orderBy(F.desc("n"), "piece")
    chars = (chars.withColumn("rank", F.row_number().over(w))
             .filter(F.col("rank") <= vocab_size - n_special).checkpoint())
    room = {r["lang"]: vocab_size - n_special - int(r["k"])
            for r in chars.groupBy("lang").agg(F.count(F.lit(1)).alias("k")).collect()}
    learned: list[tuple] = []
    rounds = 0
    while any(v > 0 for v in room.values()):
        chosen = next_merges(words, merges_per_round, room)
        if not chosen:
            break
        for lang_name, ps in chosen.items():
            learned.extend((lang_name, l + r) for l, r in ps)
            room[lang_name] -= len(ps)
        words = apply_merges(words, chosen)
        rounds += 1
        if rounds % checkpoint_every == 0:
            words = words.checkpoint()
    merged_schema = "lang string, piece string, merge_no int"
    merged = spark.createDataFrame(
        [(l, p, i) for i, (l, p) in enumerate(learned)], merged_schema)
    langs = chars.select("lang").distinct()
    base = chars.select("lang", "piece", (F.col("rank") + n_special - 1).cast("int").alias("piece_id"))
    seq = Window.partitionBy("lang").orderBy("merge_no")
    offset = chars.groupBy("lang").agg(F.count(F.lit(1)).alias("k"))
    later = (merged.join(offset, "lang")
             .select("lang", "piece", (F.row_number().over(seq) + F.col("k") + n_special - 1)
                     .cast("int").alias("piece_id")))
    pieces = base.unionByName(later)
    # A merged piece may equal an existing one (e.g. the same text reached by
    # another split); keep its first id and renumber densely.
    first = pieces.groupBy("lang", "piece").agg(F.min("piece_id").alias("piece_id"))
    dense = Window.partitionBy("lang").orderBy("piece_id")
    renum = first.select("lang", "piece", (F.row_number().over(dense) + n_special - 1).cast("int").alias("piece_id"))
    special_rows = F.array(*[F.struct(F.lit(pid).cast("int").alias("piece_id"), F.lit(piece).alias("piece"))
                             for pid, piece in SPECIALS])
    out = (langs.select("lang", F.explode(special_rows).alias("s"))
           .select("lang", "s.piece_id", "s.piece").unionByName(renum.select("lang", "piece_id", "piece")))
    return out.select("lang", "piece_id", "piece", (-F.col("piece_id")).cast("float").alias("score"))
