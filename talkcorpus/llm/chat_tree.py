"""Conversations as training text, with shared beginnings written once.

Conversations that begin with the same turns form a prefix tree.  A pack holds the
turns of a part of that tree depth first, each turn once.  For every turn it tells
the position of its first character, as if only its own conversation stood there, and
which intervals of the pack it may attend to: its ancestors.  So one pass over a
pack trains all its conversations.  ``tokenize_packs`` gives the same as subword ids
and token positions, which a trainer takes as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .byte_pairs import Encoder, Vocabulary

#: Strings that steer chat models; a backslash after the first letter disarms them.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ARMED = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_DISARMED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROLS))
END = "<|end|>\n"
#: Characters after which a pack is closed.
PACK_CHARS = 200_000

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TURN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", pa.list_(INTERVAL)), ("loss", INTERVAL)])
PACK = pa.schema([("text", pa.string()), ("turns", pa.list_(TURN)), ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
_SPAN = "struct<start: int, end: int>"
TURNS_DDL = f"array<struct<start: int, end: int, position: int, attends: array<{_SPAN}>, loss: {_SPAN}>>"
PACK_DDL = f"text string, turns {TURNS_DDL}, conversations array<struct<conv_id: long, last_turn: int>>"


def escape(text: str) -> str:
    """No control string is left; ``unescape`` gives the text back."""
    return _ARMED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _DISARMED.sub(lambda m: m[0][0] + m[0][2:], text)


def escape_role(role: str) -> str:
    """As ``escape``, and without the mark that ends a role."""
    return re.sub(r"\|(\\*>)", r"|\\\1", escape(role))


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\|\\(\\*>)", r"|\1", role))


class Pack:
    """Turns written one after the other, and the branch that leads to the last."""

    def __init__(self):
        self.parts, self.turns, self.conversations, self.size = [], [], [], 0
        self.branch: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.branch)) and self.branch[shared][0] == turns[shared]:
            shared += 1
        del self.branch[shared:]
        for role, text in turns[shared:]:
            head, body = f"<|{escape_role(role)}|>\n", escape(text)
            above = [self.turns[i] for _, i in self.branch]
            start, begin = self.size, self.size + len(head)
            self.parts.append(head + body + END)
            self.size += len(self.parts[-1])
            self.turns.append({"start": start, "end": self.size, "position": sum(t["end"] - t["start"] for t in above),
                               "attends": [{"start": t["start"], "end": t["end"]} for t in above],
                               "loss": {"start": begin, "end": begin + len(body)} if role == "assistant" else None})
            self.branch.append(((role, text), len(self.turns) - 1))
        self.conversations.append({"conv_id": conv_id, "last_turn": self.branch[-1][1]})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "conversations": self.conversations}


def pack_conversations(rows: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of formatted conversations from rows of (conv_id, turn, role, text).

    Turns stand in the order of ``turn``; ties by role and text; repeated rows are
    turns of their own.  A null text or role is empty.  Rows without an id are one
    conversation.  Only texts of the role ``assistant`` are under the loss.
    Where a pack is full, the next one writes the shared turns again.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("said"))
    # Sorted by the hashes of their turns, conversations of one branch are neighbours.
    path = F.transform("said", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "said")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            for i in range(batch.num_rows):
                said = batch.column(1)[i].as_py()
                pack.add(batch.column(0)[i].as_py(), [(t["role"], t["text"]) for t in said])
                if pack.size >= pack_chars:
                    yield pa.RecordBatch.from_pylist([pack.row()], PACK)
                    pack = Pack()
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], PACK)

    return ordered.mapInArrow(run, PACK_DDL)


def turn_parts(text: str, turn: dict) -> tuple[int, int, int]:
    """Where a turn's opening, its text and its closing mark begin in the pack."""
    return turn["start"], text.index("|>\n", turn["start"]) + 3, turn["end"] - len(END)


def in_tokens(text: str, turns: list[dict], encoder: Encoder) -> tuple[list[int], list[dict]]:
    """A pack's subword ids, and its turns with token offsets in place of characters.

    Opening, text and closing mark of a turn are encoded each by itself, so no token
    reaches over the edge of a turn or of a loss span, and a turn has the same ids
    in whatever conversation it stands.
    """
    cuts = [at for t in turns for at in turn_parts(text, t)] + [len(text)]
    ids, sizes = encoder.encode(pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.string()))
    # An empty text begins and ends at one character, but also at one token.
    token = dict(zip(cuts, [0, *sizes.cumsum().tolist()]))

    def span(s: dict | None) -> dict | None:
        return s and {"start": token[s["start"]], "end": token[s["end"]]}

    out = []
    for t in turns:
        attends = [span(a) for a in t["attends"]]
        out.append({**span(t), "position": sum(a["end"] - a["start"] for a in attends), "attends": attends, "loss": span(t["loss"])})
    return ids.tolist(), out


def tokenize_packs(packs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add to each pack its subword ids (``ids``) and its turns in token offsets
    (``token_turns``, like ``turns``): position ids, attention intervals and loss spans
    for training.  Each shared turn is encoded once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    names = ["text", "turns", "conversations", "ids", "token_turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(Vocabulary(content))
            for i in range(batch.num_rows):
                ids, turns = in_tokens(batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), encoder)
                added = [pa.array([ids], pa.list_(pa.int32())), pa.array([turns], pa.list_(TURN))]
                yield pa.RecordBatch.from_arrays([c.slice(i, 1) for c in batch.columns] + added, names)

    return packs.select(*names[:3]).mapInArrow(run, f"{PACK_DDL}, ids array<int>, token_turns {TURNS_DDL}")


def read_turn(text: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, _, body = text[2:-len(END)].partition("|>\n")
    return unescape_role(role), unescape(body)


def read_conversations(packs: DataFrame) -> DataFrame:
    """What packs say about each conversation: (conv_id, turns, loss_text,
    formatted_chars, n_tokens), read from the packed text along its attention intervals.
    ``n_tokens`` is null for packs without token positions."""
    if "token_turns" not in packs.columns:
        packs = packs.withColumn("token_turns", F.lit(None).cast(TURNS_DDL))
    schema = T.StructType.fromDDL("conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long, n_tokens long")
    arrow = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.string()), ("formatted_chars", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, turns, conversations, tokens = (batch.column(c)[i].as_py() for c in range(4))
                loss = {t["start"]: unescape(text[t["loss"]["start"]:t["loss"]["end"]]) for t in turns if t["loss"]}
                out = []
                for c in conversations:
                    last = turns[c["last_turn"]]
                    spans = [*last["attends"], last]
                    end = tokens and tokens[c["last_turn"]]
                    said = [read_turn(text[s["start"]:s["end"]]) for s in spans]
                    out.append({"conv_id": c["conv_id"], "turns": [{"role": r, "text": t} for r, t in said],
                                "loss_text": "".join(loss.get(s["start"], "") for s in spans), "formatted_chars": sum(s["end"] - s["start"] for s in spans),
                                "n_tokens": end and end["position"] + end["end"] - end["start"]})
                yield pa.RecordBatch.from_pylist(out, arrow)

    return packs.select("text", "turns", "conversations", "token_turns").mapInArrow(run, schema)
