"""Token matches against the tokenizers' own libraries and all pairs of byte ranges."""

from __future__ import annotations

import collections
import os
import sys

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from talkcorpus.llm import byte_pairs, token_alignment

# Made up for the test, with strings that steer models and characters that one tokenizer changes.
TEXTS = ["The lamp, the river and the unfathomable stone.", None, "", " ", "a  b\n\nc\t", "l'été — 漢字 🙂 naïve", "▁changed", "<|endoftext|> <s> </s>", "x" * 3000,
         "The lamp, the river", "don't  stop 1234567 é\x85", "\x00\x01", "The lamp, the river", "word " * 400]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(files, texts: list) -> list[tuple]:
    one = tokenizers.Tokenizer.from_file(files[0])
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters, found = byte_pairs.byte_letters(), []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            found.append((0, 0, [], []))
            continue
        spans = []
        for ids, spelled in ((a, spelled_a), (b, spelled_b)):
            at, own = 0, []
            for i, s in zip(ids, spelled):
                own.append((at, at + len(s), i))
                at += len(s)
            spans.append(own)
        links = [(i, j) for p, q, i in spans[0] for u, v, j in spans[1] if p < v and u < q]
        ends = sorted({q for _, q, _ in spans[0]} & {q for _, q, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for _, q, i in own if low < q <= high) for own in spans) for low, high in zip([0, *ends], ends)]
        found.append((len(a), len(b), groups, links))
    return found


@pytest.mark.parametrize("common", [100_000, 1])
def test_groups_links_and_counts(spark, files, monkeypatch, common):
    """With links looked up in the rows, and with most of them joined."""
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    want = expected(files, TEXTS)
    assert want[6][0] == 0 and want[7][0] > 0
    counts = collections.Counter(link for *_, links in want for link in set(links))
    best: dict = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    docs = spark.createDataFrame([(i, t, 9, "own") for i, t in enumerate(TEXTS)], "doc_id int, text string, links int, row string").repartition(2)
    got = {r["doc_id"]: r for r in token_alignment.rate_links(token_alignment.align_tokens(docs, *files)).collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) == (n_a, n_b, len(groups), len(links), ";".join(groups)), TEXTS[i]
        assert (r["n_best"], r["count_sum"], r["row"]) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), "own")


def test_an_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert token_alignment.rate_links(token_alignment.align_tokens(docs, *files)).count() == 0


def test_new_words_take_no_python_steps_of_their_own(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())

    def calls(words: int) -> int:
        tokens, made = aligner.tokens(pa.array([" ".join(f"w{i * 7919}" for i in range(words))])), []
        sys.setprofile(lambda frame, event, arg: made.append(event))
        try:
            aligner.align(*tokens)
        finally:
            sys.setprofile(None)
        return len(made)

    calls(10)
    assert calls(5000) < calls(50) + 100
