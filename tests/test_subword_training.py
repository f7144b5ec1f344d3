"""Subword training: one merge per round equals a plain sequential byte-pair
learner; more merges per round keep the vocabulary size and round-trip."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from talkcorpus.operators.subword_training import train_bpe
from talkcorpus.operators.subwords import decode_subwords, encode_subwords

TEXTS = [("fr", "le chat est là le chat dort"), ("fr", "les chats sont là"), ("fr", "lll ll l"),
         ("en", "the cat is there the cat sleeps"), ("en", "cats and dogs"), ("en", None)]


def naive_bpe(texts, merges, least=2):
    words = Counter()
    for t in texts:
        for w in t.split():
            words[tuple("▁" + w)] += 1
    learned = []
    for _ in range(merges):
        pairs = Counter()
        for syms, n in words.items():
            for a, b in zip(syms, syms[1:]):
                pairs[(a, b)] += n
        pairs = {p: n for p, n in pairs.items() if n >= least}
        if not pairs:
            break
        best = min(pairs, key=lambda p: (-pairs[p], p))
        learned.append(best[0] + best[1])
        new = Counter()
        for syms, n in words.items():
            out, i = [], 0
            while i < len(syms):
                if i + 1 < len(syms) and (syms[i], syms[i + 1]) == best:
                    out.append(syms[i] + syms[i + 1]); i += 2
                else:
                    out.append(syms[i]); i += 1
            new[tuple(out)] += n
        words = new
    return learned


def test_one_merge_per_round_equals_sequential(spark):
    df = spark.createDataFrame(TEXTS, "lang string, text string").filter(F.col("text").isNotNull())
    fr_chars = len(set("".join("▁" + w for t, in [(x,) for l, x in TEXTS if l == "fr"] for w in t.split())))
    size = 4 + fr_chars + 6
    vocab = train_bpe(df, vocab_size=size, merges_per_round=1).filter(F.col("lang") == "fr")
    got = [r["piece"] for r in vocab.orderBy("piece_id").collect()]
    assert got[:4] == ["<pad>", "<unk>", "<s>", "</s>"]
    merged = got[4 + fr_chars:]
    want = naive_bpe([t for l, t in TEXTS if l == "fr"], 6)
    assert merged == want


def test_any_number_of_merges_a_round_gives_the_same_vocabulary(spark):
    """Many ties, overlapping pairs and pieces reached in two ways, against the sequential learner."""
    r = random.Random(3)
    texts = [" ".join("".join(r.choices("aab c", k=r.randrange(1, 9))) for _ in range(30)) for _ in range(12)]
    df = spark.createDataFrame([("fr", t) for t in texts], "lang string, text string")
    got = [[(p["piece_id"], p["piece"]) for p in train_bpe(df, 60, k).orderBy("piece_id").collect()] for k in (1, 5, 128)]
    assert got[0] == got[1] == got[2]
    merged = list(dict.fromkeys(naive_bpe(texts, 52, least=1)))
    assert [p for _, p in got[0] if len(p) > 1 and not p.startswith("<")] == merged


def test_batched_rounds_give_a_usable_vocabulary(spark):
    df = spark.createDataFrame(TEXTS, "lang string, text string").filter(F.col("text").isNotNull())
    vocab = train_bpe(df, vocab_size=40, merges_per_round=8)
    ids = [r["piece_id"] for r in vocab.filter(F.col("lang") == "en").orderBy("piece_id").collect()]
    assert ids == list(range(len(ids))) and len(ids) <= 40
    assert vocab.groupBy("lang", "piece").count().filter("count > 1").count() == 0
    bitext = spark.createDataFrame([("train", "en", "s1", "le chat dort", "the cat sleeps")],
                                   "split string, lang string, segment_id string, text_src string, text_tgt string")
    enc = encode_subwords(bitext, vocab)
    row = decode_subwords(enc, vocab).first()
    assert (row["src_text"], row["tgt_text"]) == ("le chat dort", "the cat sleeps")
    assert 1 not in enc.first()["tgt_ids"]
