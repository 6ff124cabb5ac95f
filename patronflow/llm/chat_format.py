"""Formats conversations as training text by assembling bytes column by column.

A turn becomes ``<s>role[INST]text</s>``. Where a role or text holds one of
the control strings ``<s> </s> [INST] [/INST]``, a backslash is put behind the
string's first character, behind those that are already there one more, so the
texts can be read back exactly and no text can pose as a turn.

All turns of an Arrow batch are formatted at once: the lengths of headers,
contents and closings give every segment's offset, and the segments are
scattered into one preallocated buffer that becomes the output column.

Each turn stays a row of its own, with its place in the conversation. Tasks
work on stretches of the sorted turns and count from where theirs begins; what
earlier tasks hold of the same conversation is added afterwards. So a
conversation may be of any length and is never gathered in one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronflow.llm.common import small_batches, stored

OPEN, MIDDLE, CLOSE = b"<s>", b"[INST]", b"</s>"
LEARNED_ROLE = "assistant"
PIECE = "conv_id long, number long, start long, n_chars int, formatted string, learned_start int, learned_end int"
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)</s>", re.DOTALL)
ESCAPE = re.compile(r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])")


def _escaped(texts: pa.Array) -> pa.Array:
    angled = pc.replace_substring_regex(texts, r"<(\\*/?s>)", r"<\\\1")
    return pc.replace_substring_regex(angled, r"\[(\\*/?INST\])", r"[\\\1")


def unescaped(text: str) -> str:
    return ESCAPE.sub("", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes, and the offsets at which each begins and the last ends."""
    texts = pa.concat_arrays([texts]).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def _scatter(out: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy the values at ``offsets`` of ``data`` to ``starts`` of ``out``."""
    sizes = np.diff(offsets)
    shift = np.repeat(starts - offsets[:-1], sizes)
    out[shift + np.arange(offsets[0], offsets[-1])] = data[offsets[0] : offsets[-1]]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each turn formatted, its length, and where its text begins and ends in it, in code points."""
    columns = [_bytes(_escaped(pc.fill_null(values, ""))) for values in (roles, texts)]
    role_size, text_size = (np.diff(offsets) for _, offsets in columns)
    edges = np.concatenate(([0], np.cumsum(len(OPEN) + role_size + len(MIDDLE) + text_size + len(CLOSE))))
    start, ends = edges[:-1], edges[1:]
    text_start = start + len(OPEN) + role_size + len(MIDDLE)
    out = np.empty(int(edges[-1]), np.uint8)
    for at, mark in ((start, OPEN), (text_start - len(MIDDLE), MIDDLE), (ends - len(CLOSE), CLOSE)):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for at, (data, offsets) in zip((start + len(OPEN), text_start), columns, strict=True):
        _scatter(out, at, data, offsets)
    formatted = pa.LargeStringArray.from_buffers(len(roles), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out))
    points = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    length, begin, end = (points[at] - points[start] for at in (ends, text_start, text_start + text_size))
    return formatted.cast(pa.string()), length, begin, end


def _format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format a task's turns, which come sorted; numbers and places count from the task's first turn of a conversation."""
    current, number, start = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        formatted, length, begin, end = assemble(batch.column("role"), batch.column("text"))
        places = []
        for conv_id, size in zip(batch.column("conv_id").to_pylist(), length.tolist(), strict=True):
            if current != (conv_id,):
                current, number, start = (conv_id,), 0, 0
            places.append((number, start))
            number, start = number + 1, start + size
        numbers, starts = zip(*places, strict=True)
        other = ~np.asarray(pc.equal(pc.fill_null(batch.column("role"), ""), LEARNED_ROLE))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(numbers, pa.int64()), pa.array(starts, pa.int64()),
             pa.array(length, pa.int32()), formatted, *[pa.array(at, pa.int32(), mask=other) for at in (begin, end)]],
            names=["conv_id", "number", "start", "n_chars", "formatted", "learned_start", "learned_end"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns(conv_id, turn, role, text)``: joined in order they are the formatted conversation.

    ``number`` counts a conversation's turns from 0 and ``start`` is the place
    of ``formatted`` in it, ``n_chars`` long. ``learned_start`` and
    ``learned_end`` mark the assistant's text within ``formatted`` and are null
    in other turns. Places are code points, ends exclusive.

    Turns are ordered by ``turn``, nulls first, then role and a hash of the
    text; repeated rows stay repeated. A null text or role is empty. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored and an
    empty table gives an empty result.
    """
    small_batches(turns.sparkSession)
    order = ["conv_id", "turn", "role", "tie"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", F.xxhash64("text").alias("tie"))
    pieces = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_format_sorted, PIECE)
    placed = stored(pieces.withColumn("task", F.spark_partition_id()), "turns")

    # Only a task's first conversation can have begun in an earlier task, so this holds at most one row per task.
    held = placed.groupBy("conv_id", "task").agg(F.count("*").alias("turns"), F.sum("n_chars").alias("chars"))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = held.select(
        F.col("conv_id").alias("begun"), F.col("task").alias("in_task"),
        F.sum("turns").over(before).alias("turns"), F.sum("chars").over(before).alias("chars"),
    ).where("turns > 0")
    same = (F.col("task") == F.col("in_task")) & F.col("conv_id").eqNullSafe(F.col("begun"))
    return placed.join(F.broadcast(earlier), same, "left").select(
        "conv_id", (F.col("number") + F.coalesce("turns", F.lit(0))).alias("number"),
        (F.col("start") + F.coalesce("chars", F.lit(0))).alias("start"), "n_chars", "formatted", "learned_start", "learned_end")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of formatted text."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]
