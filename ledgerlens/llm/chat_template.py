r"""Conversations as training text that can be read back exactly.

Each turn is marked by its role:

    system      <<SYS>>text<</SYS>>
    user        [INST] text [/INST]
    assistant   text</s>
    any other   [ROLE]role[TEXT]text[/ROLE]

A text may hold such marks itself. So every rendered turn is parsed again and
compared with its source, and kinds of marks in the text are escaped until both are
identical. An escaped mark has one more backslash after its first character than
the text had; reading takes one away. The parser is back at its start after each
turn, so turns that read back alone also do so in a row, and a conversation of any
length is rendered turn by turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ledgerlens.llm.ordered_digests import fold_groups, in_order

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")}
OTHER, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/ROLE]"
# A mark's first character, the backslashes put after it, and its rest.
MARK = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|TEXT\]|</?SYS>>|/s>)")
PIECES = "conv_id long, turn long, role string, formatted string, loss_start long, loss_end long"
# Formatted text is read back in pieces of about this many characters.
READ_CHARS = 1_000_000


def escape(text: str, kinds: set[str]) -> str:
    """Add a backslash inside every mark of the given kinds."""
    return MARK.sub(lambda m: f"{m[1]}\\{m[2]}{m[3]}" if m[1] + m[3] in kinds else m[0], text) if kinds else text


def unescape(text: str) -> str:
    """Take one backslash out of every mark that has some."""
    return MARK.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and the text's start and end in ``formatted``, for each turn; ValueError if it is no chat."""
    at = 0
    while at < len(formatted):
        role = next((r for r in ("system", "user") if formatted.startswith(MARKS[r][0], at)), "assistant")
        begin, close = MARKS[role]
        at += len(begin)
        if role == "assistant" and formatted.startswith(OTHER, at):
            middle = formatted.index(OTHER_TEXT, at)
            role, close = unescape(formatted[at + len(OTHER):middle]), OTHER_END
            at = middle + len(OTHER_TEXT)
        end = formatted.index(close, at)
        yield role, unescape(formatted[at:end]), at, end
        at = end + len(close)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends in it."""
    hidden: set[str] = set()
    while True:
        begin, end = MARKS.get(role) or (OTHER + escape(role, hidden) + OTHER_TEXT, OTHER_END)
        body = escape(text, hidden)
        formatted = begin + body + end
        try:
            turns = parse(formatted)
            if next(turns)[:2] == (role, text) and next(turns, None) is None:
                return formatted, len(begin), len(begin) + len(body)
        except ValueError:  # a mark in the text opened a turn that never ends
            pass
        hidden.add(next(k for m in MARK.finditer(role + "\n" + text) if (k := m[1] + m[3]) not in hidden))


def format_turns(turns: DataFrame) -> DataFrame:
    """Render every row of (conv_id, turn, role, text).

    Returns conv_id, turn, role, ``formatted``, and the span of code points in it
    that a model learns from: an assistant's text, for other roles NULL. A
    conversation's training text is its rows' ``formatted`` by turn, with nothing
    between. A NULL text or role is empty. Repeated rows stay; other columns are
    ignored.
    """
    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            roles = [r or "" for r in frame["role"]]
            done = [format_turn(role, text or "") for role, text in zip(roles, frame["text"], strict=True)]
            learned = [role == "assistant" for role in roles]
            yield pd.DataFrame({
                "conv_id": frame["conv_id"], "turn": frame["turn"], "role": roles, "formatted": [d[0] for d in done],
                "loss_start": pd.array([d[1] if x else None for d, x in zip(done, learned, strict=True)], "Int64"),
                "loss_end": pd.array([d[2] if x else None for d, x in zip(done, learned, strict=True)], "Int64")})

    columns = turns.selectExpr("CAST(conv_id AS long) AS conv_id", "CAST(turn AS long) AS turn", "role", "text")
    return columns.mapInPandas(render, PIECES)


class ReadBack:
    """Reads a conversation's training text and its loss spans, and sums up what they hold."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, rows: list[tuple]) -> None:
        """Take the next rendered turns, named tuples of ``PIECES``."""
        texts = [row.formatted for row in rows]
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < READ_CHARS:
                size += len(texts[end])
                end += 1
            for role, text, _, _ in parse("".join(texts[start:end])):
                self.turns.update(f"{role}\n{text}\n".encode())
                self.n_turns += 1
            self.chars += size
            start = end
        for row in rows:
            if not pd.isna(row.loss_start):
                part = unescape(row.formatted[int(row.loss_start):int(row.loss_end)])
                self.loss.update(part.encode())
                self.loss_chars += len(part)

    def result(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its training text holds when it is parsed again.

    Turns are counted and digested as role, line end, text, line end; the loss
    columns cover the unescaped text under the loss spans. Rows with equal turns
    follow one another by role and text, NULL turns come first, and rows without
    conv_id are one conversation.
    """
    return fold_groups(in_order(formatted, "conv_id", "turn", "role", "formatted"), "conv_id", ReadBack,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")
