"""The document operators against plain Python on small made-up texts, with
nulls, empty texts, ties, repeated rows and columns named like the results."""

from __future__ import annotations

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from talkcorpus.llm import arrays, byte_pairs, decontamination, fingerprints, language, line_dedup, near_duplicates, quality, substring_dedup, toxicity

WORDS = "lamp river stone cloud paper green window table music garden silver".split()
SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
COLUMNS = "doc_id long, text string, n_words long, kept_text string, id string, node int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", "  ", "\n", " é ", ". "]) for _ in range(n))


def documents(spark, texts: list):
    """Rows with ids 0, 1, ... and further columns whose names clash."""
    return spark.createDataFrame([(i, t, 7, "own", "x", 1) for i, t in enumerate(texts)], COLUMNS)


TEXTS = [prose(1, 200), None, "", prose(1, 200), prose(2, 90) + prose(1, 200)[50:600], "one", "\n\n", prose(3, 30), prose(3, 30), "x" * 5000, "É\x85ß 漢字 " * 40]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_go_from_later_documents(spark):
    got = by_id(substring_dedup.drop_repeated_passages(documents(spark, TEXTS), window=12))
    first: dict = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 11):
            if first.setdefault(tuple(words[k:k + 12]), i) < i:
                gone.update(range(k, k + 12))
        assert got[i]["n_words"] == len(words) and got[i]["n_removed"] == len(gone)
        assert got[i]["kept_text"] == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert {k for s in got[i]["removed"] for k in range(s["start"], s["end"])} == gone
        assert got[i]["id"] == "x"


@pytest.mark.parametrize("most", [64 << 20, 1])
def test_common_lines_go_everywhere(spark, monkeypatch, most):
    monkeypatch.setattr(line_dedup, "INDEX_BYTES", most)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    lines = ["Share this", " share THIS\t", "Log in", "", "news É", "tail"]
    texts = ["\n".join(random.Random(i).sample(lines, 4) + [f"own {i}"]) for i in range(30)] + [None, "", "Share this", "\n"]
    got = by_id(line_dedup.drop_common_lines(documents(spark, texts), min_documents=5))
    key = lambda line: line.strip(SPACE).translate(LOWER)
    counts = collections.Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    for i, text in enumerate(texts):
        split = (text or "").split("\n")
        kept = [x for x in split if not (key(x) and counts[key(x)] >= 5)]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["text"] or "") == (len(split), len(split) - len(kept), "\n".join(kept))


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = arrays.mix(np.arange(1, 5001, dtype=np.uint64))
    index = line_dedup.PerfectHash.unpacked(line_dedup.PerfectHash.build(keys, np.arange(5000)).packed())
    assert sorted(index.slots(keys)) == list(range(5000))
    assert (index.documents(keys) == np.arange(5000)).all()
    assert not index.documents(arrays.mix(np.arange(6000, 9000, dtype=np.uint64))).any()


@pytest.mark.parametrize("block", [8 << 20, 1])
def test_benchmark_passages_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = [("a", prose(1, 60)[20:260]), ("b", "ONE"), ("c", None), ("d", ""), (None, prose(3, 14)), ("a", prose(2, 20))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.find_benchmark(documents(spark, TEXTS), benchmark, size=6))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    for i, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(6, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == w[k:k + n]:
                        hit.update(range(j, j + n))
                        found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], {m["item_id"] for m in got[i]["matches"]}) == (len(own), len(hit), found)
        assert got[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def longest_runs(own: list[str], item: list[str], size: int) -> list[tuple[int, int]]:
    """(place, words) of the longest runs of ``own`` in ``item``, none inside another."""
    runs, last = [], None
    for p in range(len(own)):
        agree = [next((k for k, (x, y) in enumerate(zip(own[p:] + [None], item[b:] + [""])) if x != y), 0) for b in range(len(item))]
        end = p + max(agree, default=0)
        if end - p >= min(size, len(item)) > 0 and end != last:
            runs.append((p, end - p))
        last = end
    return runs


def test_matches_with_repetitive_items_are_the_longest():
    for seed in range(200):
        r = random.Random(seed)
        size, letters = r.randint(1, 5), "ab" if seed % 2 else "abcd"
        texts, items = ([[r.choice(letters) for _ in range(r.choice(lengths))] for _ in range(4)] for lengths in ([0, 3, 30], [0, 2, 12, 20]))
        sought = decontamination.passages(list("0123"), [" ".join(x) for x in items], size)
        found = decontamination.longest_matches(pa.array([" ".join(x) for x in texts]), sought)[1].to_pylist()
        for own, matches in zip(texts, found):
            for i, item in enumerate(items):
                here = [m for m in matches if m["item_id"] == str(i)]
                assert [(m["doc_word"], m["n_words"]) for m in here] == longest_runs(own, item, size)
                assert all(own[m["doc_word"]:][:m["n_words"]] == item[m["item_word"]:][:m["n_words"]] for m in here)


def test_a_text_of_one_repeated_word_is_matched_once_for_each_place():
    """Like a table full of zeros: 100,000 equal words against an item of 500."""
    sought = decontamination.passages(["zeros"], ["0 " * 500], 13)
    tracemalloc.start()
    words, matches = decontamination.longest_matches(pa.array(["0 " * 100_000]), sought)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words[0] == 100_000 and len(matches[0]) == 99_501 and peak < 200e6


def likeness(a: str, b: str) -> float:
    x, y = (collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (t.split() for t in (a, b)))
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys())


def test_likeness_is_the_probability_jaccard_index():
    pairs = [("a b c d e f g h", "a b c d e f g x"), ("a b c d e " * 5, "a b c d e " * 3 + "q r s"), ("a b", "a b"), ("a b", "a c")]
    got = near_duplicates.likeness(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]), 5)
    assert np.allclose(got, [likeness(a, b) for a, b in pairs])


def test_near_duplicates_form_groups_and_one_stays(spark):
    base = [random.Random(9).choice(WORDS) + str(i) for i in range(300)]
    copies = [" ".join(["new" if i == 40 + 20 * c else w for i, w in enumerate(base)]) for c in range(12)]
    texts = [prose(4, 100), *copies, None, "", " ".join(base).upper(), prose(5, 100), prose(4, 100), "short text", "short text"]
    docs = documents(spark, texts).union(documents(spark, texts[:1]))
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: 1 if i in (*range(1, 13), 15) else {17: 0, 19: 18}.get(i, i) for i in range(20)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 13, 14, 16, 18]


def test_near_copies_among_letters_of_one_template_are_found(spark):
    # Made up for the test: letters that are alike by 0.78; every fiftieth has a copy alike by 0.82.
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    letters = [own("template", 266) + " " + (own(f"pair{i // 50}", 8) + " " + own(f"letter{i}", 30) if i % 50 < 2 else own(f"letter{i}", 38)) for i in range(1500)]
    assert likeness(letters[2], letters[3]) < 0.79 and 0.8 < likeness(letters[0], letters[1]) < 0.83
    docs = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i - 1 if i % 50 == 1 else i for i in range(1500)}


def test_rounds_end_when_central_texts_link_hardly_any_others(spark, monkeypatch):
    # Made up for the test: letters of one template, with a pair alike by 0.82 among each ten.
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    letters = [own("template", 266) + " " + (own(f"pair{i // 10}", 8) + " " + own(f"letter{i}", 30) if i % 10 < 2 else own(f"letter{i}", 38)) for i in range(600)]
    rounds, pairs_of = [], near_duplicates.candidate_pairs
    monkeypatch.setattr(near_duplicates, "candidate_pairs", lambda members: rounds.append(1) or pairs_of(members))
    docs = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i - 1 if i % 10 == 1 else i for i in range(600)}
    assert len(rounds) == 1


def test_texts_meet_each_leader_once_however_many_bands_they_share(spark):
    leaders = "array(" + ", ".join(f"struct({i}L as node, {i}L as root)" for i in range(5)) + ") as leaders"
    met = spark.range(20).withColumnRenamed("id", "band").crossJoin(spark.range(40).selectExpr("id as node", "if(id < 30, id, 0) as root")).selectExpr("*", leaders)
    got = [(x["node"], x["leader"]) for x in near_duplicates.meetings(met).collect()]
    assert sorted(got) == [(node, leader) for node in range(40) for leader in range(5) if leader != (node if node < 30 else 0)]


def test_all_pairs_that_are_alike_are_found_on_rare_shingles(spark):
    """Against all pairs: texts of many roots in one band, made of a few common passages with edits."""
    r = random.Random(5)
    bases = [[r.choice(WORDS) + str(r.randrange(9)) for _ in range(60)] for _ in range(4)]
    texts = []
    for i in range(160):
        words = list(bases[i % 4])
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = r.choice(["new", f"own{i}", f"shared{i % 9}"])
        texts.append(" ".join(words[:r.randrange(40, 61)] + words[:r.choice([0, 0, 9])]))
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "node long, text string")
    members = table.selectExpr("1L band", "node", "node root")
    got = {(p["a"], p["b"]) for p in near_duplicates.rare_pairs(members, table, 0.8, 5).collect()}
    pairs = [(i, j) for j in range(len(texts)) for i in range(j)]
    left, right = (pa.array([texts[p[side]] for p in pairs]) for side in (0, 1))
    alike = {p for p, x in zip(pairs, near_duplicates.likeness(left, right, 5)) if x >= 0.8}
    assert len(alike) > 100 and alike <= got and len(got) < len(pairs) / 4


def test_components_of_random_links(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    root = {x: x for link in links for x in link}
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {x["node"]: x["root"] for x in near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(x, x) == y for x, y in root.items())


def test_subword_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    letters = "ab  \n\t\r\x1c\x85  'sdréß漢😀1²½_-=́<|endoftext|>A\x00"
    texts = TEXTS + ["<|endoftext|>", "it's we'll 'tis 'll'd", "=" * 3000] + ["".join(random.Random(i).choices(letters, k=i % 60)) for i in range(400)]
    encoded = byte_pairs.encode(documents(spark, texts), path)
    got, library = by_id(byte_pairs.decode(encoded, path)), Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_fingerprints_follow_edits():
    texts = [prose(i, 800) for i in range(20)]
    edited = [t[:len(t) // 2] + prose(99, 400)[:len(t) // 2] for t in texts]
    signed = fingerprints.fingerprints(pa.array([*texts, *edited, *texts, None, ""]))
    assert signed[:20] == signed[40:60] and signed[60] == signed[61]
    assert (fingerprints.likenesses(signed[:20], signed[:20]) == 1).all()
    assert fingerprints.likenesses(signed[:20], signed[20:40]).min() > 0.3 > fingerprints.likenesses(signed[:19], signed[1:20]).max()
    assert fingerprints.edit_distances(["kitten", "", "abc"], ["sitting", "ab", "abc"]).tolist() == [3, 2, 0]


def test_classifiers_learn_from_labelled_rows(spark):
    # Made up for the test: invented insults mark toxic texts, symbols poor ones.
    texts, labels = [], []
    for i in range(240):
        bad = i % 4 == 0
        texts.append(prose(i, 60) + (random.Random(i).choice(["grubbel", "snotwort"]) + " " if bad else "") + prose(i + 999, 20))
        labels.append(int(bad))
    rows = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(zip(texts, labels))], "doc_id long, text string, label int")
    field = toxicity.train(rows.filter("doc_id < 160"))
    got = by_id(toxicity.score_toxicity(documents(spark, [*texts, None, ""]), field))
    assert all((got[i]["toxicity"] >= 0.3) == bool(labels[i]) for i in range(160, 240)) and got[240]["toxicity"] == got[241]["toxicity"] < 0.3
    for i in range(160, 240, 4):
        assert [texts[i].encode()[s["start"]:s["end"]].decode() for s in got[i]["toxic_spans"]][0] in ("grubbel", "snotwort")

    poor = rows.selectExpr("doc_id", "if(label = 1, translate(text, 'aeo', '#$%'), text) text", "1 - label label")
    machine = quality.train(poor.filter("doc_id < 160"))
    scored = quality.score_quality(poor, machine).filter("doc_id >= 160").collect()
    assert all((r["quality"] >= 0.5) == bool(r["label"]) for r in scored)
    assert len(by_id(quality.score_quality(documents(spark, TEXTS), machine))) == len(TEXTS)


def test_toxicity_of_documents_is_learnt_from_whole_texts(spark):
    # Made up for the test: long texts, some with an invented insult.
    texts = [prose(i, 300) + ("grubbel " if i % 4 == 0 else "") + prose(i + 999, 50) for i in range(80)]
    label = np.array([i % 4 == 0 for i in range(80)], float)
    field = toxicity.train(spark.createDataFrame([(i, t, int(x)) for i, (t, x) in enumerate(zip(texts, label))], "doc_id long, text string, label int"))
    spans, features = toxicity.word_features(pa.array(texts))
    p = toxicity.probabilities(field.weights, field.steps, features, spans.first)
    assert np.allclose(field.document, toxicity.logistic(toxicity.summary(p, spans.first), label), rtol=1e-6)


def test_toxic_words_are_found_alike_wherever_runs_are_cut(monkeypatch):
    random = np.random.default_rng(2)
    weights, steps = random.normal(0, 2, 50), np.array([[1.0, -2.0], [-1.5, 2.0]])
    first = np.concatenate([[0], np.cumsum([130, 0, 1, 64, 65, 300, 7])])
    features = random.integers(0, 50, (first[-1], 1))
    cut = toxicity.probabilities(weights, steps, features, first)
    monkeypatch.setattr(toxicity, "CHAIN", 300)
    assert np.allclose(cut, toxicity.probabilities(weights, steps, features, first))


def test_languages_are_told_apart(spark):
    # Made up for the test: four alphabets of syllables stand for languages.
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["strk", "pfl", "ung"], "cc": ["éa", "çoi", "eux"], "dd": ["ñi", "ción", "os"]}
    rows = [(i, "".join(random.Random(i).choices([*s, " "], k=80)), lang) for i, (lang, s) in enumerate(list(sounds.items()) * 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    codes = language.train(docs.filter("doc_id < 40"))
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["lang_score"] <= 1 for r in language.identify(docs, codes).collect())
    odd = by_id(language.identify(documents(spark, [None, "", "12 !?", "kalomi"]), codes))
    assert [odd[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "aa"]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labelled = docs.selectExpr("doc_id", "text", "1 label", "'en' lang")
    for out in (substring_dedup.drop_repeated_passages(docs), line_dedup.drop_common_lines(docs), decontamination.find_benchmark(docs, benchmark),
                near_duplicates.near_duplicate_groups(docs), near_duplicates.drop_near_duplicates(docs), fingerprints.fingerprint(docs),
                toxicity.score_toxicity(docs, toxicity.train(labelled)), quality.score_quality(docs, quality.train(labelled)), language.identify(docs, language.train(labelled))):
        assert out.count() == 0
    assert not by_id(decontamination.find_benchmark(documents(spark, TEXTS), benchmark))[0]["contaminated"]
