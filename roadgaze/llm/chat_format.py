"""Formats conversations with any chat template and finds each turn's text in the result.

A template is a function from turns (role and text pairs) to a string; nothing else about it is known.
Each conversation is rendered one turn longer at a time. What a rendering adds to the one before it is
the span of the new turn. Where it doesn't begin with the one before, the template rewrites history,
and the conversation gets no loss mask, because its earlier spans don't hold. Two made-up texts in the
place of a turn's own show where in the span the template puts the text.

Rendering every prefix copies text that grows with the square of the number of turns. Costly work on a
turn, such as escaping, is therefore done once for each turn, before any rendering. A conversation becomes
one string, so all its turns are held by one task.

Defined cases: null roles and texts are empty. Turns are ordered by number, null first, then by role
and text; repeated rows are turns of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]
Preparation = Callable[[str, str], tuple[str, str]]

HEADER, END = "###", "</turn>"


def escape(text: str) -> str:
    """Breaks up control strings with backslashes, so that only the template can write them."""
    return re.sub("#(?=##)", r"#\\", text.replace("\\", "\\\\").replace(END, r"<\/turn>"))


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def unescaped(text: Column) -> Column:
    """``unescape`` as a column expression."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escaped_turn(role: str, text: str) -> tuple[str, str]:
    """Role and text as ``marked_turns`` needs them; a colon ends the role there."""
    return escape(role).replace(":", r"\:"), escape(text)


def marked_turns(turns: Turns) -> str:
    """A template that puts each escaped turn between a header with its role and an end mark."""
    return "".join([f"{HEADER} {role}:\n{text}\n{END}\n" for role, text in turns])


def read_marked_turns(formatted: str) -> Turns:
    """The turns that ``marked_turns`` has written, as they were before ``escaped_turn``."""
    turns = re.findall(rf"(?s){HEADER} ((?:\\.|[^\\:])*):\n(.*?)\n{END}\n", formatted)
    return [(unescape(role), unescape(text)) for role, text in turns]


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    same, end = 0, min(len(a), len(b))
    while same < end:
        middle = (same + end + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle - 1
    return same


def locate_turns(turns: Turns, template: Template) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The formatted conversation, the spans of each turn and of its text, and the first turn that rewrites history."""
    done, spans, rewritten = "", [], None
    for number, (role, _) in enumerate(turns):
        now = template(turns[: number + 1])
        if not now.startswith(done):
            rewritten = number if rewritten is None else rewritten
        start = len(done) if rewritten is None else _shared(done, now)
        a, b = (template([*turns[:number], (role, probe)])[start:] for probe in ("a", "b"))
        before, after = _shared(a, b), _shared(a[::-1], b[::-1])
        if before == len(a):  # the template leaves such turns out
            after = len(now) - start - before
        spans.append((start, len(now), start + before, max(start + before, len(now) - after)))
        done = now
    return done, spans, rewritten


def format_conversations(rows: DataFrame, template: Template = marked_turns, prepare: Preparation = escaped_turn,
                         learned_role: str = "assistant", key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row for each conversation: ``key``, ``formatted``, ``turn_spans``, ``loss_spans`` and ``rewritten_at``.

    ``prepare`` changes each role and text once, before ``template`` renders them over and over.
    Spans are in characters. Those of the loss mask hold the texts of ``learned_role``, as prepared.
    """
    span = "struct<start: int, end: int>"
    empty = F.lit("")

    @F.arrow_udf(f"struct<formatted: string, turn_spans: array<{span}>, loss_spans: array<{span}>, rewritten_at: int>")
    def render(conversations: pa.Array) -> pa.Array:
        rows = []
        for conversation in conversations.to_pylist():
            turns = [(t["role"], t["text"]) for t in conversation]
            formatted, spans, rewritten = locate_turns([prepare(*t) for t in turns], template)
            learned = [s for s, (name, _) in zip(spans, turns) if name == learned_role and rewritten is None]
            rows.append({"formatted": formatted, "turn_spans": [{"start": s[0], "end": s[1]} for s in spans],
                         "loss_spans": [{"start": s[2], "end": s[3]} for s in learned], "rewritten_at": rewritten})
        place = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("turn_spans", place), ("loss_spans", place), ("rewritten_at", pa.int32())]))

    turns = rows.select(F.col(key).alias("key"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), empty).alias("role"),
        F.coalesce(F.col(text).cast("string"), empty).alias("text")).alias("turn"))
    whole = turns.groupBy("key").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select(F.col("key").alias(key), render("turns").alias("r")).select(key, "r.*")


def read_back(formatted: Column) -> Column:
    """The turns in a text of ``marked_turns``, as an array of role and text."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def read(texts: pa.Array) -> pa.Array:
        turns = [[{"role": r, "text": t} for r, t in read_marked_turns(x or "")] for x in texts.to_pylist()]
        return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return read(formatted)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, of the turns read back from them, and of what the loss mask covers."""
    formatted = format_conversations(conversations).withColumn("turns", read_back(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.withColumns({"said": said, "learned": learned}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "rewritten_at")
