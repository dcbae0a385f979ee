"""Chat training texts from event logs.

A chat service logs events, not messages: a message starts, its text arrives in pieces, an
answer is generated anew, a message is edited later on. The log is partitioned by
conversation and sorted by sequence number, and each conversation's events are folded into
its final messages, which are then rendered with a template:

* ``<s>text</s>`` for the assistant,
* ``[INST] role`` + line feed + ``text [/INST]`` for anyone else.

Where a text contains one of these four control strings, or one already escaped, a backslash
is put behind its first character, so texts come back exactly and none can pose as a turn.
The loss mask lists the assistant's texts as code-point ranges of the rendered text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSISTANT = "assistant"
_CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST\]|s>))")
_ESCAPED = re.compile(r"([\[<])(\\*)\\(/?(?:INST\]|s>))")
_TURN = re.compile(r"<s>(.*?)</s>|\[INST\] ([^\n]*)\n(.*?) \[/INST\]", re.DOTALL)

FORMATTED = "conv_id long, formatted string, loss_mask array<struct<start: int, end: int>>"
PARSED = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the ranges of the assistant's texts in it."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        before, after = ("<s>", "</s>") if role == ASSISTANT else (f"[INST] {_role_line(role)}\n", " [/INST]")
        text = escape(text)
        if role == ASSISTANT:
            mask.append({"start": at + len(before), "end": at + len(before) + len(text)})
        parts.append(before + text + after)
        at += len(parts[-1])
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    found = (m.groups() for m in _TURN.finditer(formatted))
    return [(ASSISTANT, unescape(a)) if a is not None else (_role(r), unescape(t)) for a, r, t in found]


class _Conversation:
    """The state of one conversation while its events are folded."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.last = conv_id, None
        self.messages: dict[int | None, tuple[str, list[str]]] = {}

    def apply(self, seq: int | None, message: int | None, kind: str | None, role: str | None, text: str | None) -> None:
        if seq is not None and seq == self.last:
            return
        self.last = seq
        if kind == "start" or message not in self.messages:
            self.messages[message] = (role or "", [])
        if kind in ("regenerate", "edit"):
            self.messages[message][1].clear()
        if kind in ("delta", "edit"):
            self.messages[message][1].append(text or "")

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(pieces)) for role, pieces in self.messages.values()]


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def formatted(done: list[_Conversation]) -> pa.RecordBatch:
        rows = [(c.conv_id, *render(c.turns())) for c in done]
        mask = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), mask))]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "loss_mask"])

    current = None
    for batch in batches:
        done = []
        for conv_id, *event in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current.conv_id:
                done += [current] if current else []
                current = _Conversation(conv_id)
            current.apply(*event)
        yield formatted(done)
    if current:
        yield formatted([current])


def format_chats(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_mask) of every conversation in an event log.

    ``events`` has conv_id, seq, message, kind, role and text. Kinds are ``start`` (a message
    with a role), ``delta`` (more text), ``regenerate`` (drop the text so far) and ``edit``
    (replace the text); others only mark that the message exists. Messages keep the order of
    their first events. An event that repeats the sequence number before it was delivered twice
    and counts once. Null texts and roles are empty; events without a conversation form one.
    A task holds one conversation at a time.
    """
    log = events.select("conv_id", "seq", "message", "kind", "role", "text")
    log = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message")
    return log.mapInArrow(_folded, FORMATTED)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        texts, masks = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
        loss = ["".join(unescape(text[m["start"] : m["end"]]) for m in mask) for text, mask in zip(texts, masks)]
        columns = [pa.array(turns, turn), pa.array(loss, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        names = ["conv_id", "turns", "loss_text", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)


def read_chats(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, loss_text, formatted_chars): formatted conversations taken apart again."""
    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(_parsed, PARSED)
