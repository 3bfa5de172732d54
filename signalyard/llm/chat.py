"""Chat transcripts as training text, checked by a grammar round trip.

Every conversation is rendered, parsed again and compared with its turns. Turns that don't come
back identical, or that hold a start or end mark, are escaped. The mask of the text to train on is
a list of spans of the rendered text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
Turn = tuple[str, str]

#: One backslash more or less within "<|" keeps any text apart from markup, reversibly.
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
#: A role is one line, so it has a line feed and a bar escaped by letters.
_ROLE_CODES = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
_ROLE_NAMES = {code: char for char, code in _ROLE_CODES.items()}
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _render(turn: Turn, escaped: bool) -> str:
    role, text = turn
    if escaped:
        role, text = re.sub(r"[\\\n|]", lambda m: _ROLE_CODES[m[0]], role), escape(text)
    return f"{START}{role}\n{text}{END}\n"


def parse(rendered: str) -> list[Turn] | None:
    """The turns of a rendered conversation; None if it isn't one."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found or any(mark in part for mark in (START, END) for part in found.groups()):
            return None
        role = re.sub(r"\\[\\np]", lambda m: _ROLE_NAMES[m[0]], found[1])
        turns.append((role, unescape(found[2])))
        at = found.end()
    return turns


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation, and the spans of the texts to train on."""
    escaped = [parse(_render(turn, False)) != [turn] for turn in turns]
    parts = [_render(turn, e) for turn, e in zip(turns, escaped, strict=True)]
    if parse("".join(parts)) != turns:  # what each part alone doesn't show
        parts = [_render(turn, True) for turn in turns]
    spans, at = [], 0
    for (role, _), part in zip(turns, parts, strict=True):
        if role == TRAINED_ROLE:
            spans.append((at + len(START) + len(role) + 1, at + len(part) - len(END) - 1))
        at += len(part)
    return "".join(parts), spans


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        made = [render([(t["role"] or "", t["text"] or "") for t in turns]) for turns in batch.column("turns").to_pylist()]
        spans = [[{"start": a, "stop": b} for a, b in found] for _, found in made]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([text for text, _ in made], pa.string()), pa.array(spans, spans_type)],
            ["conv_id", "formatted", "loss_spans"],
        )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` per conversation of ``conversations(conv_id, turn, role, text)``.

    Turns stand in the order of ``turn``, then of role and text where it repeats or is null (null
    first). Null roles and texts are empty. ``loss_spans`` has the characters of each assistant
    text in ``formatted``. Rows without ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(_format, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, stop: long>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
            turns = parse(text)
            trained = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            row = len(turns), sha256(whole.encode()).hexdigest(), len(trained), sha256(trained.encode()).hexdigest(), len(text)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *arrays], ["conv_id", *names])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, lengths and digests of its turns and its trained text, read back from the formatted text."""
    formatted = format_conversations(conversations)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        _digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
