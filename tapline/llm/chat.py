"""Training texts from chat logs: events are folded into final messages, then rendered with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Strings that chat models read as control marks. None may stand in a message's text.
CONTROLS = [
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
]
LEARNED_ROLE = "assistant"
_START, _END = "<|im_start|>", "<|im_end|>\n"
_UNSAFE = re.compile("|".join([r"\\", *(re.escape(c[0]) + f"(?={re.escape(c[1:])})" for c in CONTROLS)]))

EVENTS = ("start", "delta", "edit", "regenerate")
SAMPLE = "conv_id long, n_turns long, text string, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """The text with a backslash inside every control string, and backslashes doubled."""
    return _UNSAFE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """One text of marked turns, and the spans that a model learns to write."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        opening, body = f"{_START}{escape(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            loss.append({"start": at + len(opening), "end": at + len(opening) + len(body)})
        parts += [opening, body, _END]
        at += len(opening) + len(body) + len(_END)
    return "".join(parts), loss


def read_back(text: str) -> list[tuple[str, str]]:
    """The messages of a rendered text."""
    turns = text.split(_START)[1:]
    split = (turn.removesuffix(_END).partition("\n") for turn in turns)
    return [(unescape(role), unescape(body)) for role, _, body in split]


class _Conversation:
    """Messages by turn, as the events so far leave them."""

    def __init__(self) -> None:
        self._turns: dict[int, tuple[str, list[str]]] = {}

    def take(self, kind: str, turn: int, role: str, text: str) -> None:
        if kind == "regenerate":
            # what followed the old answer is void
            self._turns = {t: m for t, m in self._turns.items() if t < turn}
        if kind == "delta" and turn in self._turns:
            self._turns[turn][1].append(text)
        else:
            kept = self._turns[turn][0] if kind == "edit" and turn in self._turns else role
            self._turns[turn] = (kept, [text])

    def messages(self) -> list[tuple[str, str]]:
        return [(role.replace("\n", " "), "".join(parts)) for _, (role, parts) in sorted(self._turns.items())]


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold rows sorted by conversation and sequence; only one conversation is open at a time."""
    kinds = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ])
    now, state = None, _Conversation()

    def finished() -> dict:
        messages = state.messages()
        text, loss = render(messages)
        return {"conv_id": now, "n_turns": len(messages), "text": text, "loss": loss}

    opened = False
    for batch in batches:
        done = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "kind", "turn", "role", "text"))
        for conversation, kind, turn, role, text in zip(*columns, strict=True):
            if opened and conversation != now:
                done.append(finished())
                state = _Conversation()
            now, opened = conversation, True
            state.take(kind, turn, role or "", text or "")
        yield pa.RecordBatch.from_pylist(done, kinds)
    if opened:
        yield pa.RecordBatch.from_pylist([finished()], kinds)


def training_texts(events: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text, loss`` per conversation of ``events(conv_id, seq, kind, turn, role, text)``.

    Events apply in the order of ``seq``: ``start`` opens a message, ``delta``
    adds to it, ``edit`` replaces its text, and ``regenerate`` drops it and all
    later ones and opens it anew. Events that repeat a ``seq`` apply in the
    order of their other columns. Null texts and roles are empty, line breaks
    in roles become spaces, and a message without events doesn't exist. Events
    without a conversation form one conversation of their own.
    """
    ordered = events.selectExpr(
        "cast(conv_id AS bigint) AS conv_id", "cast(seq AS bigint) AS seq", "kind", "coalesce(cast(turn AS bigint), 0) AS turn",
        "role", "text",
    )
    return (
        ordered.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "turn", "kind", "role", "text")
        .mapInArrow(_fold, SAMPLE)
    )


def summarize(samples: DataFrame) -> DataFrame:
    """Counts and digests of what the rendered texts hold, read back from them.

    ``turns_sha256`` covers every turn's role and text, and the ``loss``
    columns the text under the loss mask without its escapes.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_back(row["text"])
                learned = "".join(unescape(row["text"][span["start"] : span["end"]]) for span in row["loss"])
                every = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(every.encode()).hexdigest(), "loss_chars": len(learned),
                    "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(row["text"]),
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
            ]))

    return samples.mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
