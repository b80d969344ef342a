"""Format conversations as training text, with the spans a model learns from.

Every turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. A control
string inside a role or text gets a backslash after its first character, one
more if there are some already, so that reading back restores every text
exactly. Whole batches are put together at once: the lengths of all
pieces give each one's place, and one gather copies headers and contents into
the output buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm.words import small_batches
from claimrate.workers import ship_package_code

BACKSLASH = 92


@dataclass(frozen=True)
class Template:
    """Marks around a turn's role and text, and all strings that a text must not hold as they are.

    No control string may hold a character that one begins with, so that they never overlap.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"

    def controls(self, more: str) -> re.Pattern[bytes]:
        """Control strings with any number of backslashes after the first character, or with one at least."""
        strings = (self.start, self.middle, self.end, *self.others)
        if {s[0] for s in strings} & set("".join(s[1:] for s in strings)):
            raise ValueError("a control string holds a character that one begins with")
        first = "".join(re.escape(c) for c in sorted({s[0] for s in strings}))
        return re.compile(f"(?=[{first}])(?:{'|'.join(re.escape(s[0]) + more + re.escape(s[1:]) for s in strings)})".encode())


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None and len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def escaped(column: pa.Array, controls: re.Pattern[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column with a backslash more in every control string."""
    data, offsets = _bytes_of(column)
    found = np.array([m.span() for m in controls.finditer(data)], np.int64).reshape(-1, 2)
    # what only looks like a control string where one text follows another is none
    within = np.searchsorted(offsets, found[:, 0], "right") == np.searchsorted(offsets, found[:, 1], "left")
    at = found[within, 0] + 1
    return np.insert(data, at, BACKSLASH), offsets + np.searchsorted(at, offsets, "right")


def assemble(roles: pa.Array, texts: pa.Array, template: Template) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: its bytes, where every turn starts, and where every text starts and ends."""
    controls = template.controls(r"\\*")
    role_data, role_at = escaped(roles, controls)
    text_data, text_at = escaped(texts, controls)
    marks = [np.frombuffer(mark.encode(), np.uint8) for mark in (template.start, template.middle, template.end)]
    pool = np.concatenate([*marks, role_data, text_data])
    mark_at = np.cumsum([0, *map(len, marks)])
    turns = len(roles)
    lengths = np.stack([
        np.full(turns, len(marks[0])), np.diff(role_at), np.full(turns, len(marks[1])), np.diff(text_at), np.full(turns, len(marks[2])),
    ], axis=1)
    sources = np.stack([
        np.full(turns, mark_at[0]), mark_at[3] + role_at[:-1], np.full(turns, mark_at[1]),
        mark_at[3] + len(role_data) + text_at[:-1], np.full(turns, mark_at[2]),
    ], axis=1)
    places = np.concatenate([[0], np.cumsum(lengths)])
    index = np.repeat(sources.ravel() - places[:-1], lengths.ravel()) + np.arange(places[-1])
    return pool[index], places[::5], np.stack([places[3::5], places[4::5]], axis=1)


def format_conversations(conversations: DataFrame, template: Template = Template(), turns_per_part: int = 4096) -> DataFrame:
    """Conversations as text, with the spans of the texts to learn.

    ``conversations`` has conv_id, turn, role and text; turns go by number, null
    ones first, equal ones by role and text. Null roles and texts count as
    empty; a null conv_id is a conversation of its own. Returns conv_id, part,
    formatted, and the starts and ends (in characters of formatted) of every
    text of the role to learn. A conversation is one row, unless its turn
    numbers pass ``turns_per_part``: then each stretch of so many numbers is a
    part of its own, and the parts joined in order are the whole. Repeated
    turns stay; other columns are ignored.
    """
    ship_package_code()
    number = F.col("turn").cast("long")
    turn = F.struct(number.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # turns without a number and with one below 0 come first
    part = F.greatest(F.floor(number / turns_per_part), F.lit(0)).cast("long")
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"), part.alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "turns"):
            turns = batch.column("turns")
            first = np.append(0, np.cumsum(turns.value_lengths().to_numpy()))
            _, roles, texts = turns.flatten().flatten()
            data, at, spans = assemble(roles, texts, template)
            rows = at[first]
            # characters are bytes that don't continue another one
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            learned = np.flatnonzero(np.array(roles.to_pylist(), object) == template.learned_role)
            own = np.searchsorted(first, learned, "right") - 1
            begin = characters[rows[own]]
            bounds = pa.array(np.searchsorted(learned, first), pa.int32())
            text = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data)])
            starts, ends = (pa.array(characters[spans[learned, k]] - begin) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("part"), text.cast(pa.string()),
                 pa.ListArray.from_arrays(bounds, starts), pa.ListArray.from_arrays(bounds, ends)],
                ["conv_id", "part", "formatted", "learn_from", "learn_to"],
            )

    return grouped.mapInArrow(write, "conv_id long, part long, formatted string, learn_from array<long>, learn_to array<long>")


class Reader:
    """Takes formatted text apart again."""

    def __init__(self, template: Template):
        self.controls = template.controls(r"\\+")
        marks = [re.escape(m) for m in (template.start, template.middle, template.end)]
        self.turn = re.compile(f"{marks[0]}(.*?){marks[1]}(.*?){marks[2]}", re.DOTALL)

    def plain(self, text: str) -> str:
        return self.controls.sub(lambda m: m[0][:1] + m[0][2:], text.encode()).decode()

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        return [(self.plain(role), self.plain(text)) for role, text in self.turn.findall(formatted)]


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Checksums of conversations as read from their formatted text, to verify an export.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, a line
    break after each), loss_chars and loss_sha256 (all text within the spans to
    learn) and formatted_chars. A conversation's parts are read one
    after another, so memory doesn't grow with their number.
    """
    ship_package_code()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, out = Reader(template), []
        rows = (row for batch in small_batches(batches, "formatted") for row in batch.to_pylist())
        for conversation, parts in groupby(rows, lambda row: row["conv_id"]):
            turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for row in parts:
                turns = reader.turns(row["formatted"])
                turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                learned = "".join(reader.plain(row["formatted"][a:b]) for a, b in zip(row["learn_from"], row["learn_to"]))
                loss_hash.update(learned.encode())
                n_turns, loss_chars, formatted_chars = n_turns + len(turns), loss_chars + len(learned), formatted_chars + len(row["formatted"])
            out.append((conversation, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars))
            if len(out) == 10_000:
                yield _table(out)
                out = []
        yield _table(out)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(read, SUMMARY)


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = [c.split() for c in SUMMARY.split(", ")]
    types = [pa.int64() if kind == "long" else pa.string() for _, kind in columns]
    values = list(zip(*rows)) or [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [name for name, _ in columns])
