"""Conversations as training texts, with the place of every turn.

A template is a function from turns to text, of which nothing else is known. It
is given successively longer beginnings of a conversation. Where each output
starts with the one before, the difference is the new turn's span. Where it
doesn't, the template rewrites history; such conversations are marked, and their
turns are found in the finished text instead. A turn's own words are located by
rendering it twice with different letters in their place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings that steer chat models. Inside texts they are broken up by a backslash.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>")
OPEN = re.compile("|".join(rf"{re.escape(first)}\\*(?={'|'.join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)})"
                           for first in sorted({c[0] for c in CONTROLS})))
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escaped(text: str) -> str:
    """``text`` with one backslash more after the first character of each control string.

    Strings that already have backslashes there get one more too, so that
    ``unescaped`` always gives the text back.
    """
    return OPEN.sub(lambda m: m[0] + "\\", text)


def unescaped(text: str) -> str:
    return OPEN.sub(lambda m: m[0].removesuffix("\\"), text)


def chat_markup(turns: list[Turn]) -> str:
    """The default template: each turn between ``<|im_start|>role`` and ``<|im_end|>``."""
    def named(role: str) -> str:
        return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))

    return "".join(f"<|im_start|>{named(role)}\n{escaped(text)}<|im_end|>\n" for role, text in turns)


def read_markup(formatted: str) -> list[Turn]:
    """The turns from which ``chat_markup`` made a text."""
    def plain(role: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))

    return [(plain(m[1]), unescaped(m[2])) for m in TURN.finditer(formatted)]


class Layout(NamedTuple):
    """A rendered conversation: each turn's span, and the span of its text within."""

    text: str
    turns: list[tuple[int, int]]
    contents: list[tuple[int, int]]
    rewrites_history: bool


def difference(left: str, right: str, start: int) -> int:
    """Where two texts that agree up to ``start`` first differ."""
    width = 256
    while left[start:start + width] == right[start:start + width] and start < len(left):
        start += width
    return start + next((i for i, (a, b) in enumerate(zip(left[start:], right[start:], strict=False)) if a != b),
                        min(len(left), len(right)) - start)


def lay_out(turns: list[Turn], template: Template) -> Layout:
    """Render a conversation turn by turn and find where each turn went."""
    def content(before: list[Turn], role: str, after: list[Turn], start: int, length: int) -> tuple[int, int]:
        a, b = (template([*before, (role, letter), *after]) for letter in "ab")
        head = difference(a, b, start)
        return head, max(head, length - (len(a) - head - 1))

    text = template([])
    spans, contents = [], []
    for i, (role, _) in enumerate(turns):
        longer = template(turns[:i + 1])
        if not longer.startswith(text):
            break
        spans.append((len(text), len(longer)))
        contents.append(content(turns[:i], role, [], len(text), len(longer)))
        text = longer
    else:
        return Layout(text, spans, contents, False)
    text = template(turns)
    contents = [content(turns[:i], role, turns[i + 1:], 0, len(text)) for i, (role, _) in enumerate(turns)]
    return Layout(text, contents, contents, True)


SPAN = StructType().add("start", IntegerType()).add("end", IntegerType())
FORMATTED = (StructType().add("text", StringType()).add("turns", ArrayType(SPAN)).add("loss", ArrayType(SPAN))
             .add("rewrites_history", BooleanType()))
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
TURNS = ArrayType(StructType().add("role", StringType()).add("text", StringType()))


def format_conversations(rows: DataFrame, template: Template = chat_markup,
                         loss_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``text``, and as lists of character spans ``turns`` and
    ``loss``, the texts of ``loss_role`` that a model is to learn; and
    ``rewrites_history``. Turns are taken by number, nulls first, repeated numbers by
    role and text; null roles and texts count as empty. Other columns are left out.
    A conversation is one text in the end, so its turns do meet in one task, and
    rendering its beginnings takes time with the square of its turns.
    """
    @F.arrow_udf(FORMATTED)
    def rendered(conversations: pa.Array) -> pa.Array:
        def layouts() -> Iterator[dict]:
            for conversation in conversations:
                turns = [(t["role"], t["text"]) for t in conversation.as_py()]
                out = lay_out(turns, template)
                yield {"text": out.text, "turns": [dict(start=a, end=b) for a, b in out.turns],
                       "loss": [dict(start=a, end=b) for (a, b), (role, _) in zip(out.contents, turns, strict=True)
                                if role == loss_role],
                       "rewrites_history": out.rewrites_history}

        return pa.array(list(layouts()), pa.struct([("text", pa.string()), ("turns", SPANS), ("loss", SPANS),
                                                    ("rewrites_history", pa.bool_())]))

    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("conversation"))
    return gathered.select("conv_id", rendered("conversation").alias("out")).select("conv_id", "out.*")


@F.arrow_udf(TURNS)
def turns_of(texts: pa.Array) -> pa.Array:
    """Column function: the turns read back from texts in the default template."""
    return pa.array([[{"role": role, "text": text} for role, text in read_markup(t.as_py())] for t in texts],
                    pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


@F.arrow_udf(StringType())
def _unmasked(texts: pa.Array, loss: pa.Array) -> pa.Array:
    return pa.array(["".join(unescaped(t[s["start"]:s["end"]]) for s in spans)
                     for t, spans in zip(texts.to_pylist(), loss.to_pylist(), strict=True)], pa.string())


def loss_text(text: Column | str = "text", loss: Column | str = "loss") -> Column:
    """Everything under the loss mask, as it was before the default template escaped it."""
    return _unmasked(text, loss)
