"""Format conversations for training, assembled as columns of bytes.

Each turn becomes ``<s>[role] text</s>``. Control strings inside a text are
broken by a backslash after their first character, and one more is added where
there are some already, so formatting can be undone exactly. The loss mask covers
what the assistant says.

A batch of conversations is written into one preallocated buffer: the lengths of
all headers, texts and footers give their offsets by a cumulative sum, and each
kind of segment is copied by one scatter.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.tokens import text_buffers

OPEN, CLOSE, TRAINED_ROLE = "<s>", "</s>", "assistant"
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_BROKEN = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>\[([^\]]*)\] (.*?)</s>", re.S)

FORMATTED = "text string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _BROKEN.sub(r"\1\2\3", text)


def _escaped_role(role: str) -> str:
    return re.sub(r"[%\]<\[]", lambda m: f"%{ord(m[0]):02x}", role)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    role = lambda r: re.sub("%([0-9a-f]{2})", lambda m: chr(int(m[1], 16)), r)
    return [(role(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def _scatter(out: np.ndarray, at: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> None:
    """Copy every segment data[offsets[i]:offsets[i+1]] to out[at[i]:]."""
    sizes = np.diff(offsets)
    source = data[offsets[0] : offsets[-1]]
    out[np.repeat(at - (offsets[:-1] - offsets[0]), sizes) + np.arange(len(source))] = source


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format turns into conversations; ``turns[i]`` is where conversation i begins.

    Returns the formatted texts, and for each turn the start and end of its text in
    code points of its conversation.
    """
    suspect = pa.compute.match_substring_regex(texts, r"[<\[]\\*/?(s>|INST\])").to_pylist()
    if any(suspect):
        texts = pa.array([escape(t) if s else t for t, s in zip(texts.to_pylist(), suspect)], pa.string())
    names = roles.dictionary_encode()
    headers = pa.array([f"{OPEN}[{_escaped_role(r)}] " for r in names.dictionary.to_pylist()], pa.string()).take(names.indices)
    head_offsets, head_data = text_buffers(headers)
    text_offsets, text_data = text_buffers(texts)
    head, body = np.diff(head_offsets), np.diff(text_offsets)
    starts = np.concatenate([[0], np.cumsum(head + body + len(CLOSE))])
    out = np.empty(starts[-1], np.uint8)
    _scatter(out, starts[:-1], head_offsets, head_data)
    _scatter(out, starts[:-1] + head, text_offsets, text_data)
    for k, byte in enumerate(CLOSE.encode()):
        out[starts[1:] - len(CLOSE) + k] = byte
    formatted = pa.LargeStringArray.from_buffers(len(turns) - 1, pa.py_buffer(starts[turns].astype(np.int64)), pa.py_buffer(out))
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.repeat(starts[turns[:-1]], np.diff(turns))
    begin = starts[:-1] + head
    return formatted, points[begin] - points[conversation], points[begin + body] - points[conversation]


def format_chats(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, the formatted ``text``, and ``loss``, the trained spans in code points.

    Turns stand by turn number, nulls first, then by role and text, so repeated
    turns have a fixed order. Null roles and texts count as empty. Rows with a null
    conversation id form one conversation. An empty table gives an empty result.
    A conversation is one training example, so one task holds all of it.
    """
    said = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    chats = rows.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def formatted(turns: pa.Array) -> pa.Array:
        flat = turns.flatten()
        bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        roles, texts = flat.field("role").cast(pa.string()), flat.field("text").cast(pa.string())
        text, start, end = assemble(roles, texts, bounds)
        trained = pa.compute.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays([pa.array(start[trained]), pa.array(end[trained])], names=["start", "end"])
        before = np.concatenate([[0], np.cumsum(trained)])[bounds]
        return pa.StructArray.from_arrays([text.cast(pa.string()), pa.ListArray.from_arrays(before.astype(np.int32), spans)], names=["text", "loss"])

    return chats.select(F.col("conv_id").alias(conv_col), F.arrow_udf(formatted, FORMATTED)("turns").alias("chat")).select(conv_col, "chat.*")


def trained_text(text: Column, loss: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""

    def read(text: pa.Array, loss: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), loss.to_pylist())
        return pa.array(["".join(unescape(t[s["start"] : s["end"]]) for s in spans) for t, spans in rows], pa.string())

    return F.arrow_udf(read, "string")(text, loss)


def parsed_turns(text: Column) -> Column:
    """The turns of a formatted conversation, read back as an array of (role, text)."""

    def read(text: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([[{"role": r, "text": t} for r, t in read_turns(x)] for x in text.to_pylist()], kind)

    return F.arrow_udf(read, "array<struct<role:string,text:string>>")(text)
