"""Packed conversations read back as they were, with shared turns written once."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from talkcorpus.llm.chat_tree import CONTROLS, END, PACK_DDL, Pack, escape, pack_conversations, read_conversations, read_turn, tokenize_packs, unescape
from talkcorpus.llm.jobs import tokenizer_path


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*CONTROLS, "<", "|", "\\", "/", "s>", "[", "INST]", "end|>", "a", "\n"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_disarms(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_conversations_read_back_from_packs(spark):
    # Made up for the test: short turns, one of them full of control strings.
    rows = [(c, 0, "system", "Be brief.") for c in range(6)] + [(c, 1, "user", f"q{c % 2}") for c in range(6)]
    rows += [(c, 2, "assistant", None if c == 3 else f"<|end|>\n</s>{c}") for c in range(6)] + [(9, 0, "user", ""), (None, 4, None, "x")]
    packs = pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3), pack_chars=10_000)
    got = {r["conv_id"]: r for r in read_conversations(packs).collect()}
    for conv in {r[0] for r in rows}:
        said = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        assert [tuple(t) for t in got[conv]["turns"]] == said
        assert got[conv]["loss_text"] == "".join(t for r, t in said if r == "assistant")
    for pack in packs.collect():
        texts = [(tuple(map(tuple, t["attends"])), pack["text"][t["start"]:t["end"]]) for t in pack["turns"]]
        assert len(set(texts)) == len(texts)
        for t in pack["turns"]:
            assert t["position"] == sum(a["end"] - a["start"] for a in t["attends"])


def test_roles_that_hold_marks_are_read_back():
    # Made up for the test: roles with the strings that end a role or steer models.
    for role in ("a|>\nb", "|>", "|\\>", "<|>", "x|", "|\\\\>|>\n", "", "user"):
        pack = Pack()
        pack.add(1, [(role, "text |>\n")])
        assert read_turn(pack.row()["text"]) == (role, "text |>\n")


def test_token_positions_equal_conversations_encoded_alone(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path())

    def ids_of(*parts):
        return [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids]

    # Made up for the test: shared turns, empty texts, blanks at the edges, a control string.
    said = {1: [("user", " Où est\n"), ("assistant", "\n\nIci. ")], 2: [("user", " Où est\n"), ("assistant", ""), ("user", "")],
            3: [("user", " Où est\n"), ("assistant", ""), ("user", "<|endoftext|>"), ("assistant", "日本語 ok")], 4: [("system", "x")]}
    rows = [(c, i, role, text) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    packs = tokenize_packs(pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)), tokenizer_path())
    seen = set()
    for pack in packs.collect():
        for conv in pack["conversations"]:
            last = pack["token_turns"][conv["last_turn"]]
            spans = [*last["attends"], last]
            alone = [ids_of(f"<|{role}|>\n", escape(text), END) for role, text in said[conv["conv_id"]]]
            assert [pack["ids"][s["start"]:s["end"]] for s in spans] == alone
            assert last["position"] == sum(map(len, alone[:-1]))
            if last["loss"]:
                assert pack["ids"][last["loss"]["start"]:last["loss"]["end"]] == ids_of(escape(said[conv["conv_id"]][-1][1]))
            seen.add(conv["conv_id"])
    assert seen == set(said)
    assert {r["conv_id"]: r["n_tokens"] for r in read_conversations(packs).collect()} == {
        c: len(ids_of(*[p for role, text in turns for p in (f"<|{role}|>\n", escape(text), END)])) for c, turns in said.items()}


def test_no_conversations_give_no_packs(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_conversations(tokenize_packs(pack_conversations(none), tokenizer_path())).count() == 0
    assert read_conversations(spark.createDataFrame([], PACK_DDL)).count() == 0
