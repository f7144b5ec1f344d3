"""Comparisons of systems and recognisers, phrase search and sentence pair scores
against plain versions.  All sentences are made up for these tests."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import numpy as np
import pytest

from talkcorpus.operators import asr_eval, mt_compare, phrases
from talkcorpus.plans import translation

BITEXT = "split string, lang string, segment_id string, text_src string, text_tgt string"
OUTPUTS = "segment_id string, tgt_lang string, system string, prediction string"
LATEST = "segment_id string, model string, talk_id string, hypothesis string, decoded_at timestamp"
INDEX = "split string, segment_id string, talk_id string, start_time double, end_time double, wav_path string, text_fr string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_consensus_is_the_nearest_transcript(spark):
    rng, now = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [(f"s{s}", f"m{m}", "t", " ".join(rng.choices("abc", k=rng.randrange(5))), now) for s in range(40) for m in range(rng.randrange(1, 5))]
    rows += [("case", "m0", "t", " L'été, OUI ", now), ("case", "m1", "t", "lété oui", now), ("none", "m0", "t", None, now), (None, "m0", "t", "", now)]
    said = collections.defaultdict(dict)
    for s, m, _, text, _ in rows:
        if text is not None:
            said[s][m] = text.lower().replace("'", "").replace(",", "").split()
    got = {r["segment_id"]: r for r in asr_eval.consensus_transcripts(spark.createDataFrame(rows, LATEST)).collect()}
    assert set(got) == set(said)
    for s, texts in said.items():
        best = min((sum(edits(a, b) for b in texts.values()), m) for m, a in texts.items())
        assert (got[s]["distance"], got[s]["model"], got[s]["candidates"]) == (*best, len(texts))
    assert got["case"]["text_pred"] == "L'été, OUI"


@pytest.mark.parametrize("rows", [1, 7, 8, 9, 61])
def test_shares_of_blocks_add_up_to_the_test_set(rows):
    shares = [mt_compare.share_of_block(rows, b, 4000, size=8) for b in range(-(-rows // 8))]
    assert (sum(shares) == rows).all()
    for b, share in enumerate(shares):
        assert share.mean() == pytest.approx(min(8, rows - 8 * b), abs=0.35)


def test_perfect_transcripts_cost_nothing(spark):
    now = dt.datetime(2026, 1, 1)
    bitext = [("test", "en", f"s{i}", f"le chat {i} dort ici", f"ici dort {i} chat le") for i in range(4)]
    heard = [(b[2], "good", "t", f" {b[3]}\n", now) for b in bitext] + [(b[2], "bad", "t", "le chien dort", now) for b in bitext[:3]]
    heard += [("s3", "bad", "t", " ", now), ("s3", "worse", "t", None, now)]

    def model():
        return lambda records: [" ".join(reversed(r["text"].split())) if r["lang"] == "en" else None for r in records]

    rows = translation.translate_transcripts(spark.createDataFrame(bitext, BITEXT), spark.createDataFrame(heard, LATEST), model)
    got = {r["model"]: r for r in translation.speech_translation_scores(rows).collect()}
    assert set(got) == {"good", "bad"} and got["bad"]["rows"] == 3
    assert got["good"]["bleu_text"] == got["good"]["bleu_speech"] == got["good"]["agreement"] == pytest.approx(100)
    assert got["bad"]["bleu_speech"] < got["bad"]["bleu_text"]


@pytest.mark.parametrize("block", [1, 5, 4096])
def test_phrases_are_found_across_segments_but_not_talks(spark, block):
    rng = random.Random(8)
    rows = [("train", f"s{i % 17}", f"t{i % 3}", float(rng.randrange(9)) if i % 11 else None, None if i % 5 else 1.0, "w",
             " ".join(rng.choices(["Oui,", "non", "!", "été"], k=rng.randrange(4)))) for i in range(120)]
    wanted = ["oui", "OUI non", "non oui oui", "été été été été", "absent", "", "ou"]
    got = {tuple(r) for r in phrases.find_phrases(phrases.spoken_words(spark.createDataFrame(rows + rows[:9], INDEX)),
                                                  spark.createDataFrame([(w,) for w in wanted], "phrase string"), block).collect()}
    want = collections.defaultdict(list)
    for talk in ("t0", "t1", "t2"):
        said = sorted({r for r in rows if r[2] == talk and r[3] is not None}, key=lambda r: (r[3], r[1], r[4] or 0, r[6]))
        words = [(w, r[1], r[3]) for r in said for w in r[6].lower().replace(",", "").replace("!", "").split()]
        for p in (w.lower() for w in wanted if w):
            n = len(p.split())
            for i in range(len(words) - n + 1):
                if [w for w, _, _ in words[i:i + n]] == p.split():
                    want[p, talk, words[i][1]].append(words[i][2])
    assert got == {(*key, min(starts), len(starts)) for key, starts in want.items()} and len(got) > 20
