"""Groups of documents that are almost the same.

The likeness of two texts is the probability Jaccard index of their shingles
(runs of words), each weighted by how often it occurs.  ProbMinHash signatures
estimate it: every shingle sends arrivals of a Poisson process, at a rate that is its
weight, to random registers; a register keeps the shingle that came first, and a text
is done as soon as no later arrival can win.  Texts that share a band of registers
are candidates, whose true likeness is then computed from the texts.

A band can be shared by very many texts, which are never paired off: in each round
its most central texts meet the others and then leave the band (a band of
up to six texts is done at once), and texts that already belong together are
not compared again.  This goes on until a round finds hardly any link.  Texts
that are left in such bands by then can still be alike, though no central text is: they
are compared if they share one of their rarest shingles, as all texts that are alike
enough do, and if an outline of their shingles does not rule it out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import ALNUM, FOLDED, U64, lists, mix, span_hashes, windows, word_spans
from .tables import free_name, rows_from, stored

NO_ID = -(1 << 63)
#: Bits of a shingle's hash; the text's number takes the others while sorting.
SHINGLE_BITS = 44
#: Texts of each band that meet all others of it in one round.
LEADERS = 5
#: Rounds go on while more than one in so many of the compared pairs is alike.
FRUITFUL = 100
#: Words of 64 marks that outline a text; a power of two.
OUTLINE = 16


def weighted_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of all texts (a shorter text is one
    run): text, hash and count of each; and a hash of all words of each text."""
    spans = word_spans(column, ALNUM)
    words, owner = spans.hashes(FOLDED), spans.owner()
    hashes, starts = windows(words, spans.first, size)
    whole = span_hashes(words, spans.first[:-1], spans.first[1:])[0]
    counts = np.diff(spans.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    key = np.concatenate([owner[starts], short]).astype(U64) << U64(SHINGLE_BITS) | np.concatenate([hashes, whole[short]]) >> U64(64 - SHINGLE_BITS)
    key, weights = np.unique(key, return_counts=True)
    return (key >> U64(SHINGLE_BITS)).astype(np.int64), key & U64((1 << SHINGLE_BITS) - 1), weights, np.where(counts > 0, whole, U64(0))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures: one row of ``registers`` shingles for each text."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, U64)
    time, arrival = np.zeros(len(text)), 0
    while len(text):
        arrival += 1
        random = mix(shingle + U64(arrival * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((random >> U64(11)) + U64(1)) * 2.0**-53) / weight
        # A text is done with a shingle that comes later than all its registers' firsts.
        early = time < first.reshape(texts, registers).max(1)[text]
        text, shingle, weight, time, random = text[early], shingle[early], weight[early], time[early], random[early]
        register = text * registers + (mix(random) % U64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = shingle[won]
    return winner.reshape(texts, registers)


def likeness(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """The probability Jaccard index of the texts of each row: 1 if the shares
    of all shingles are equal, 0 if no shingle is common."""
    (row_a, a, count_a, _), (row_b, b, count_b, _) = weighted_shingles(left, size), weighted_shingles(right, size)
    keys = np.concatenate([row_a.astype(U64) << U64(SHINGLE_BITS) | a, row_b.astype(U64) << U64(SHINGLE_BITS) | b])
    key, at = np.unique(keys, return_inverse=True)
    x, y = np.zeros(len(key)), np.zeros(len(key))
    x[at[:len(a)]], y[at[len(a):]] = count_a, count_b
    row = (key >> U64(SHINGLE_BITS)).astype(np.int64)
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.lexsort([ratio, row])
    row, x, y, ratio = row[order], x[order], y[order], ratio[order]
    # Of shingle i, the index has 1 / sum_j max(x_j / x_i, y_j / y_i): x counts up to i's ratio, y beyond it.
    ends = np.searchsorted(row, np.arange(len(left) + 1))
    sum_x, sum_y = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(y)])
    upto_x = sum_x[1:] - sum_x[ends[row]]
    beyond_y = sum_y[ends[row + 1]] - sum_y[1:]
    both = (x > 0) & (y > 0)
    parts = 1 / (upto_x[both] / x[both] + beyond_y[both] / y[both])
    return np.bincount(row[both], parts, len(left))


def components(links: DataFrame) -> DataFrame:
    """(node, root) of all nodes of ``links`` (a, b): the root is the smallest
    node that they are connected with.  Each round links the neighbours of a node
    to the smallest of them, until nothing changes."""
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    before = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours go to the smallest one, and so does the node itself.
        large = both.join(least, "a").filter("b > a or b = root").select(F.greatest("a", "b").alias("a"), "root").filter("a != root").toDF("a", "b")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select("b", "root").filter("b != root").union(least).toDF("a", "b").distinct()
        edges = stored(small, "edges")
        now = state(edges)
        if now == before:
            return edges.toDF("node", "root")
        before = now


def meetings(met: DataFrame) -> DataFrame:
    """Each text of ``met`` (band, node, root, leaders) with every leader of its bands
    that has another root: (node, leader).  Texts that are alike share many bands with the same
    leaders, so a text's leaders are put together before they become rows."""
    others = F.transform(F.filter("leaders", lambda x: x["root"] != F.col("root")), lambda x: x["node"])
    by_text = met.select("node", others.alias("others")).filter(F.size("others") > 0).groupBy("node")
    return by_text.agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")).select("node", F.explode("others").alias("leader"))


def candidate_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of texts to compare, and the members that are left for later.

    ``members`` has (band, node, degree, root): texts of one root are known to
    belong together, and bands of one root are finished.  In the others, the
    LEADERS texts of the highest degree meet all others.
    """
    first = Window.partitionBy("band").orderBy(F.desc("degree"), "node")
    leaders = members.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= LEADERS).groupBy("band").agg(F.collect_list(F.struct("node", "root")).alias("leaders"))
    open_ = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").join(leaders, "band").select("band", "leaders")
    # Written out, so that the join below can split a band that very many texts share.
    met = members.join(stored(open_, "bands"), "band")
    later = met.filter(~F.exists("leaders", lambda x: x["node"] == F.col("node"))).select("band", "node", "degree", "root")
    return meetings(met).select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(), later


def rare_shingles(said: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text, of which two texts of different roots
    that are alike by ``similarity`` share one: (shingle, low, node, root, odds).

    ``said`` has (shingle, node, root, share): the part of a text that each shingle makes up.
    All texts have their shingles in one order: first those that no other root has, then the
    others by the number of texts that have them.  ``odds`` is u / (1 - u) for the share u before a
    shingle.  If it is the first that two texts have in common, they lack the shares u and v of
    each other, and are alike by at most 1 / (1 + u / (1 - u) + v / (1 - v)).  ``low`` is the
    smallest root that has the shingle.
    """
    met = said.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    # Written out, so that the join can split a shingle that very many texts share.
    common = said.join(stored(met.drop("high"), "met"), "shingle")
    own, before = Window.partitionBy("node"), Window.partitionBy("node").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    first = 1 - F.sum("share").over(own) + F.coalesce(F.sum("share").over(before), F.lit(0.0))
    # A little more than the share, so that rounding loses no pair.
    rare = common.withColumn("before", F.greatest(first, F.lit(0.0))).filter(F.col("before") <= 1 - similarity + 1e-9)
    return rare.select("shingle", "low", "node", "root", (F.col("before") / (1 - F.col("before"))).alias("odds"))


def outlines(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text as marks in OUTLINE words of 64 bits, and the
    smallest share that a shingle has.  A mark that only one of two texts has stands for a
    shingle that the other lacks, while different shingles may share a mark."""
    text, shingle, weight, whole = weighted_shingles(column, size)
    marks = np.zeros((len(whole), OUTLINE), U64)
    np.bitwise_or.at(marks, (text, (shingle >> U64(6) & U64(OUTLINE - 1)).astype(np.int64)), U64(1) << (shingle & U64(63)))
    least = np.full(len(whole), np.inf)
    np.minimum.at(least, text, weight)
    return marks, least / np.maximum(np.bincount(text, weight, len(whole)), 1)


def may_be_alike(similarity: float) -> Column:
    """Whether two texts can be alike, by what each lacks of the other: the share
    before the shingle they met on, or that of the marks that only one has."""
    common = sum(F.bit_count(F.col(f"mark{i}").bitwiseAND(F.col(f"met_mark{i}"))) for i in range(OUTLINE))

    def odds(side: str) -> Column:
        lacks = (F.col(f"{side}marks") - common) * F.col(f"{side}least")
        return F.greatest(F.col(f"{side}odds"), 1 / (1 - F.least(lacks - 1e-9, F.lit(0.999))) - 1)
    most = 1 / similarity - 1 + 1e-6
    return (F.col("odds") + F.col("met_odds") <= most) & (odds("") + odds("met_") <= most)


def rare_pairs(members: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Pairs of texts that share a rare shingle and can be alike by ``similarity``, of those
    ``members`` (band, node, root) whose band has several roots; each pair has two roots."""
    several = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    left = stored(members.join(several, "band", "left_semi").select("node", "root").distinct(), "left")
    left = stored(left.join(texts, "node").select("node", "root", "text"), "left")

    def shingles(piece: pa.RecordBatch) -> list[pa.Array]:
        text, shingle, weight, whole = weighted_shingles(piece.column(2), size)
        share = weight / np.bincount(text, weight, len(whole))[text]
        return [pa.array(shingle.astype(np.int64)), piece.column(0).take(pa.array(text)), piece.column(1).take(pa.array(text)), pa.array(share)]

    def outline(piece: pa.RecordBatch) -> list[pa.Array]:
        marks, least = outlines(piece.column(2), size)
        return [piece.column(0), pa.array(least), pa.array(np.bitwise_count(marks).sum(1, dtype=np.int32)), *(pa.array(m) for m in np.ascontiguousarray(marks.T).view(np.int64))]

    columns = [f"mark{i}" for i in range(OUTLINE)]
    said = stored(rows_from(left, "shingle long, node long, root long, share double", shingles), "said")
    rare = rare_shingles(said, similarity).join(rows_from(left, "node long, least double, marks int, " + ", ".join(f"{m} long" for m in columns), outline), "node")
    # Written out, so that the joins below can split a shingle that very many texts share.
    rare = stored(rare, "rare")
    other = rare.select("shingle", "low", *[F.col(c).alias(f"met_{c}") for c in ("node", "root", "odds", "least", "marks", *columns)])
    # The odds of a pair that is alike add up to no more than this, so one of the two has at most half.
    half = (1 / similarity - 1 + 1e-6) / 2
    # A few thousand texts make millions of comparisons: dealt to all tasks, however small the table.
    one = rare.filter(F.col("odds") <= half).repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    fits = may_be_alike(similarity)
    # Large groups mostly have the lowest root, and are not paired with themselves.
    pairs = one.filter("root > low").drop("low").join(other, "shingle").filter((F.col("root") > F.col("met_root")) & fits).select("node", "met_node").union(
        one.drop("low").join(other.filter((F.col("met_root") > F.col("low")) & (F.col("met_odds") > half)), "shingle").filter((F.col("root") < F.col("met_root")) & fits).select("node", "met_node"))
    return pairs.select(F.least("node", "met_node").alias("a"), F.greatest("node", "met_node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, size: int = 5, bands: int = 20, rows: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, group_id) for each row of ``docs``: documents whose
    texts are alike by ``similarity`` or more, directly or over others, have one
    group, named by its smallest id.

    Words are runs of letters and digits without regard to the case of A-Z;
    shingles have ``size`` of them.  At a likeness of 0.8, the default bands miss
    a pair once in 38,000.  A text without words (or null) is a group by
    itself.  A null id counts as the smallest id.
    """
    return _sketched(docs, similarity, size, bands, rows, doc_id, text).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.when(F.col("group_id") != NO_ID, F.col("group_id")).alias("group_id"))


def _sketched(docs: DataFrame, similarity: float, size: int, bands: int, rows: int, doc_id: str, text: str) -> DataFrame:
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("copy"), F.col(text).alias("text"))

    def sketch(piece: pa.RecordBatch) -> list[pa.Array]:
        owner, shingle, weight, whole = weighted_shingles(piece.column(2), size)
        filled = whole != 0
        signed = signatures(owner, shingle, weight, len(whole), bands * rows)[filled].reshape(-1, bands, rows)
        band = np.broadcast_to(np.arange(1, bands + 1, dtype=U64), signed.shape[:2])
        for r in range(rows):
            band = mix(band + signed[:, :, r])
        keys = pa.array(whole.view(np.int64), mask=~filled)
        return [piece.column(0), piece.column(1), keys, lists(pa.array(band.reshape(-1).view(np.int64)), np.where(filled, bands, 0))]

    sketches = stored(rows_from(texts, "id long, copy long, node long, bands array<long>", sketch), "sketches")
    # Equal texts are one node, which its first document stands for.
    nodes = stored(sketches.filter("node is not null").groupBy("node").agg(F.min(F.struct("id", "copy")).alias("at"), F.first("bands").alias("bands")), "nodes")
    members = nodes.select(F.explode("bands").alias("band"), "node")
    shared = members.join(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band")
    # The original of many edited copies shares more bands, with more texts, than any copy: it leads.
    degrees = shared.groupBy("node").agg(F.sum("n").alias("degree"))
    members = stored(shared.join(degrees, "node").select("band", "node", "degree"), "members")

    # Only texts that share a band are ever compared.
    compared = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "at.id", "at.copy")
    compared = stored(compared.join(texts, ["id", "copy"]).select("node", "text"), "compared")

    def compare(piece: pa.RecordBatch) -> list[pa.Array]:
        alike = pa.array(likeness(piece.column(2), piece.column(3), size) >= similarity)
        return [piece.column(0).filter(alike), piece.column(1).filter(alike)]

    def links(pairs: DataFrame) -> DataFrame:
        both = pairs.join(compared.toDF("a", "text_a"), "a").join(compared.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return stored(rows_from(both, "a long, b long", compare, "text_a", size=1_000_000), "links")

    def rooted(members: DataFrame) -> DataFrame:
        if roots is None:
            return members.withColumn("root", F.col("node"))
        return stored(members.join(roots, "node", "left").select("band", "node", "degree", F.coalesce("root", "node").alias("root")), "members")

    def joined(found: DataFrame) -> DataFrame | None:
        # Every text is linked to its root, which stands for the links found before.
        return roots if found.isEmpty() else components(found if roots is None else found.union(roots))

    roots, fruitful = None, True
    while fruitful:
        pairs, later = candidate_pairs(rooted(members))
        pairs = stored(pairs, "pairs")
        found = links(pairs)
        roots, members = joined(found), later.drop("root")
        fruitful = found.count() * FRUITFUL > pairs.count()
    if not pairs.isEmpty():
        roots = joined(links(stored(rare_pairs(rooted(members), compared, similarity, size), "pairs")))

    sketches = sketches.drop("bands")
    if roots is None:
        placed = nodes.select("node", "at", F.col("node").alias("root"))
    else:
        placed = nodes.join(roots, "node", "left").select("node", "at", F.coalesce("root", "node").alias("root"))
    groups = placed.join(placed.groupBy("root").agg(F.min("at").alias("first")), "root").select("node", "first")
    return sketches.join(groups, "node", "left").select("id", "copy", F.coalesce("first.id", "id").alias("group_id"), F.coalesce("first.copy", "copy").alias("group_copy"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, bands: int = 20, rows: int = 4,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id.  Of repeated rows one stays; texts without words all stay."""
    key, copy, n = (free_name(docs.columns, x) for x in ("row_id", "row_text", "row_number"))
    found = _sketched(docs, similarity, size, bands, rows, doc_id, text)
    gone = found.filter("id != group_id or copy != group_copy").select(F.col("id").alias(key), F.col("copy").alias(copy)).distinct()
    keyed = docs.withColumn(key, F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))).withColumn(copy, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    one = Window.partitionBy(key, copy).orderBy(copy)
    return keyed.join(gone, [key, copy], "left_anti").withColumn(n, F.row_number().over(one)).filter(F.col(n) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
