"""Byte-pair encoding of whole texts, and decoding back to text.

The vocabulary is a tokenizer file of the ``tokenizers`` library (byte-level
BPE).  Its content travels to the tasks with the plan, so only the caller needs
the file.  Each task keeps the ids of the words it has met; new words are
encoded together: their symbols stand in one flat array, and in each round
every word merges the pair of lowest rank it holds, found by binary search over
the sorted pair keys.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrays import BYTES, lists, ranges, span_hashes, text_bytes
from .tables import with_columns

BLANK, LETTER, NUMBER, OTHER = range(4)
NO_PAIR = np.iinfo(np.int64).max
#: Words whose ids a task keeps; beyond that it begins anew.
KEPT_WORDS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest for U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Ids, merge rules and added tokens of a byte-level tokenizer file."""

    def __init__(self, file_content: str):
        spec = json.loads(file_content)
        model, vocab = spec["model"], spec["model"]["vocab"]
        added = spec.get("added_tokens") or []
        if (model.get("type", "BPE") != "BPE" or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel"
                or spec["pre_tokenizer"].get("add_prefix_space") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only byte-level BPE without normalizer, prefix space or stripping tokens is supported")
        letters = byte_letters()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.added = {t["content"]: t["id"] for t in added}
        spelled = {i: bytes(letters[c] for c in piece) for piece, i in vocab.items() if all(c in letters for c in piece)}
        spelled |= {i: content.encode() for content, i in self.added.items()}
        sizes = np.zeros(max(spelled) + 1, np.int64)
        for i, b in spelled.items():
            sizes[i] = len(b)
        self.sizes, self.begins = sizes, np.cumsum(sizes) - sizes
        self.letters = np.frombuffer(b"".join(spelled[i] for i in sorted(spelled)), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, NO_PAIR where none is."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), NO_PAIR)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, begins)
            best = np.repeat(best, np.diff(begins, append=len(word)))
            going = best < NO_PAIR
            finished.append((word[~going], symbols[~going]))
            symbols, word, ranks, best = symbols[going], word[going], ranks[going], best[going]
            hit = np.flatnonzero(ranks == best)
            if not len(hit):
                break
            # In a run such as "aaa" the pair overlaps itself: take every second one from the left.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            hit = hit - np.arange(len(hit))
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            changed = np.concatenate([hit, hit[hit > 0] - 1])
            changed = changed[changed < len(word) - 1]
            ranks[hit] = NO_PAIR
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        words_of = np.concatenate([w for w, _ in finished]) if finished else word
        ids = np.concatenate([s for _, s in finished]) if finished else symbols
        return ids[np.argsort(words_of, kind="stable")], np.bincount(words_of, minlength=len(words))

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and how many each has."""
        sizes = self.sizes[ids]
        return self.letters[ranges(self.begins[ids], sizes)], sizes


def letter_classes() -> np.ndarray:
    """The kind of every code point: white space 0, letter 1, number 2, other 3."""
    import regex
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, named in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for m in regex.finditer(named, every):
            kinds[m.start():m.end()] = kind
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Which code points begin a word.  ``fresh`` marks where a text begins.

    A word is a run of one kind, with one space before it if there is one.
    Of other white space before a word, the last character stands alone.
    The English endings 's 't 're 've 'm 'll 'd are words of their own,
    unless a space comes first.
    """
    kind = kinds[codes]
    begins = fresh.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(begins)
    ends = np.append(runs[1:], len(codes))
    inner = ends < len(codes)
    inner[inner] = ~fresh[ends[inner]]

    after_blank = ends[(kind[runs] == BLANK) & inner]
    begins[after_blank - 1] = True
    begins[after_blank[codes[after_blank - 1] == 0x20]] = False

    # Two more codes, so that the letters after an apostrophe can be looked at.
    text = np.append(codes, [0, 0, 0])
    apart = np.append(fresh, [True, True, True])
    mark = runs[(codes[runs] == ord("'")) & begins[runs] & (ends == runs + 1) & inner]
    one = np.isin(text[mark + 1], [ord(c) for c in "stmd"])
    two = ~apart[mark + 2] & np.isin(text[mark + 1] * 256 + text[mark + 2], [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (text[mark + 2] < 256)
    mark, size = mark[one | two], np.where(one, 2, 3)[one | two]
    begins[mark + 1] = False
    rest = mark + size
    rest = rest[rest < len(codes)]
    begins[rest] |= kind[rest] == LETTER
    return begins


class Encoder:
    """Encodes texts and remembers the ids of words it has met, by their hash."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kinds = letter_classes()
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(vocabulary.added, key=len, reverse=True))) if vocabulary.added else None
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.sizes, self.begins = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, sizes = self.vocabulary.encode_words(words)
        order = np.argsort(np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = np.concatenate([self.hashes, hashes])[order]
        self.slots = np.concatenate([self.slots, len(self.sizes) + np.arange(len(words))])[order]
        self.ids, self.sizes = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.sizes, sizes])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        raw = data.tobytes()
        # An added token is a word of its own; the texts around it are split by themselves.
        special = [m for a, b in zip(offsets[:-1], offsets[1:]) for m in self.added.finditer(raw, a, b)] if self.added and self.added.search(raw) else []
        cuts = np.concatenate([offsets[:-1], np.array([x for m in special for x in m.span()], np.int64)])
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        fresh = np.zeros(len(chars) + 1, bool)
        fresh[np.searchsorted(chars, cuts)] = True
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        begins = word_starts(codes, self.kinds, fresh[:-1])
        spans = np.array([m.span() for m in special], np.int64).reshape(-1, 2)
        for a, b in np.searchsorted(chars, spans):
            begins[a + 1:b] = False
        starts = chars[begins]
        ends = np.append(starts[1:], len(data))

        hashes, where, word = np.unique(span_hashes(data, starts, ends, values=BYTES)[0], return_index=True, return_inverse=True)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes
        if new.any():
            self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())])
        slots = self.slots[np.searchsorted(self.hashes, hashes)][word]
        sizes, froms = self.sizes[slots], self.begins[slots]
        ids = self.ids[ranges(froms, sizes)]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        if special:
            at = np.searchsorted(starts, spans[:, 0])
            keep = np.ones(len(ids), bool)
            keep[ranges(upto[at] + 1, sizes[at] - 1)] = False
            ids[upto[at]] = [self.vocabulary.added[m[0].decode()] for m in special]
            ids, sizes[at] = ids[keep], 1
            upto = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the subword ids of each whole text as an int array.

    The ids are those that the tokenizer file gives in the ``tokenizers``
    library without special tokens added; an added token that stands in the
    text gets its own id.  A null or empty text has no ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    at, encoder = docs.columns.index(text), []

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        if not encoder:
            encoder.append(Encoder(Vocabulary(content)))
        ids, sizes = encoder[0].encode(piece.column(at))
        return [lists(pa.array(ids, pa.int32()), sizes)]

    return with_columns(docs, f"`{out}` array<int>", compute, text)


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that each array of ids spells, special tokens included.
    Bytes that are no UTF-8 become U+FFFD; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    schema, vocabulary = docs.schema, []
    keep = [i for i, c in enumerate(docs.columns) if c.lower() != out.lower()]
    at, names = docs.columns.index(ids), [docs.columns[i] for i in keep] + [out]

    def run(batches):
        if not vocabulary:
            vocabulary.append(Vocabulary(content))
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                piece = batch.slice(begin, 500)
                column = piece.column(at)
                spelled, sizes = vocabulary[0].spell(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
                upto = np.concatenate([[0], np.cumsum(sizes)])
                counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                cuts = upto[np.concatenate([[0], np.cumsum(counts)])]
                raw = spelled.tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([piece.column(i) for i in keep] + [pa.array(texts, pa.string())], names)

    return docs.mapInArrow(run, T.StructType([schema[i] for i in keep] + [T.StructField(out, T.StringType())]))
