"""Subword ids from a scored piece vocabulary (ids 0–3: pad, unk, start, end).

Encoding is byte-pair style: NFKC, whitespace folded, each word becomes the
code points of '▁'+word, and the adjacent pair whose concatenation is the
highest-scoring piece (leftmost on ties) is merged until none applies.  The
per-word merge loop is a small Python helper inside an Arrow UDF, fed by a
broadcast of the vocabulary (its size is the vocabulary size, a parameter,
not the data); a task remembers the words it has encoded, up to a limit.  Decoding looks
ids up in the same broadcast.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import BOS, EOS, PAD, UNK, truncate_ids, wrap_ids
from ..session import light_batches

WORD_MARK = "▁"
UNK_TEXT = " ⁇ "
MAX_VOCAB_BROADCAST = 1 << 20
#: How many words of a language a task remembers with their ids.
MAX_REMEMBERED = 100_000


def vocab_tables(vocab: DataFrame, max_pieces: int = MAX_VOCAB_BROADCAST) -> dict:
    """{lang: {piece: (piece_id, score)}} for broadcasting; refuses vocabularies
    larger than ``max_pieces`` per language."""
    sizes = {r[0]: r[1] for r in vocab.groupBy("lang").count().collect()}
    too_big = {l: n for l, n in sizes.items() if n > max_pieces}
    if too_big:
        raise ValueError(f"vocabulary too large to broadcast: {too_big}")
    out: dict = {}
    for r in vocab.select("lang", "piece", "piece_id", "score").collect():
        out.setdefault(r[0], {})[r[1]] = (int(r[2]), float(r[3]))
    return out


def encode_word(word: str, pieces: dict) -> list[int]:
    """Merge the best-scoring adjacent pair (leftmost on ties) until none is a piece."""
    syms = list(word)
    while len(syms) > 1:
        best_i, best_score = -1, None
        for i in range(len(syms) - 1):
            entry = pieces.get(syms[i] + syms[i + 1])
            if entry is not None and entry[0] > EOS and (best_score is None or entry[1] > best_score):
                best_i, best_score = i, entry[1]
        if best_i < 0:
            break
        syms[best_i:best_i + 2] = [syms[best_i] + syms[best_i + 1]]
    return [pieces[s][0] if s in pieces and pieces[s][0] > EOS else UNK for s in syms]


def encode_text(text: str | None, pieces: dict, cache: dict) -> list[int] | None:
    if text is None:
        return None
    ids: list[int] = []
    for w in unicodedata.normalize("NFKC", text).split():
        enc = cache.get(w)
        if enc is None:
            if len(cache) >= MAX_REMEMBERED:
                cache.clear()
            enc = cache[w] = encode_word(WORD_MARK + w, pieces)
        ids.extend(enc)
    return ids


def encoder(vocab: DataFrame):
    """An Arrow UDF (text, lang) → array<int> over a broadcast vocabulary; a
    task remembers the words it has encoded, up to a limit."""
    bc = vocab.sparkSession.sparkContext.broadcast(vocab_tables(vocab))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tables, caches = bc.value, {}
        for text, lang in batches:
            yield pd.Series([encode_text(t, tables.get(l, {}), caches.setdefault(l, {}))
                             for t, l in zip(text, lang)], dtype=object)

    return encode


def decoder(vocab: DataFrame):
    """An Arrow UDF (ids, lang) → text: pad, start and end dropped, unknown ids
    as ' ⁇ ', '▁' as a space, stripped."""
    bc = vocab.sparkSession.sparkContext.broadcast(vocab_tables(vocab))

    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        pieces = {lang: {i: p for p, (i, _) in table.items()} | {UNK: UNK_TEXT, PAD: "", BOS: "", EOS: ""}
                  for lang, table in bc.value.items()}
        for ids, lang in batches:
            yield pd.Series([None if row is None else "".join(
                pieces.get(l, {}).get(i, UNK_TEXT) for i in row).replace(WORD_MARK, " ").strip()
                for row, l in zip(ids, lang)], dtype=object)

    return decode


def encode_subwords(bitext: DataFrame, vocab: DataFrame, src_lang: str = "fr") -> DataFrame:
    """src_ids from text_src with the source pieces, tgt_ids from text_tgt with
    the pieces of the row's language."""
    enc = encoder(vocab)
    return light_batches(bitext).select("split", "lang", "segment_id",
                         enc(F.col("text_src"), F.lit(src_lang)).alias("src_ids"),
                         enc(F.col("text_tgt"), F.col("lang")).alias("tgt_ids"))


def decode_subwords(encoded: DataFrame, vocab: DataFrame, src_lang: str = "fr") -> DataFrame:
    dec = decoder(vocab)
    return encoded.select("split", "lang", "segment_id", dec("src_ids", F.lit(src_lang)).alias("src_text"),
                          dec("tgt_ids", "lang").alias("tgt_text"))


def tokenize_pairs(encoded: DataFrame, max_len: int = 128) -> DataFrame:
    """Start and end markers added; sequences longer than max_len cut, end kept."""
    return encoded.select("split", "lang", "segment_id",
                          truncate_ids(wrap_ids("src_ids"), max_len).alias("src"),
                          truncate_ids(wrap_ids("tgt_ids"), max_len).alias("tgt"))


def clean_predictions_for_scoring(labels: DataFrame, vocab: DataFrame, col: str = "labels") -> DataFrame:
    """Label arrays with −100 ignore markers → reference text (unmask, decode, strip)."""
    from ..functions.ids import unmask_labels
    return labels.select("split", "lang", "segment_id", decoder(vocab)(unmask_labels(col), "lang").alias("ref_text"))


SPECIALS: Sequence[tuple[int, str]] = ((PAD, "<pad>"), (UNK, "<unk>"), (BOS, "<s>"), (EOS, "</s>"))
