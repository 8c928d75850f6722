"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or it has an optional system turn and then one or
more pairs of a user's and an assistant's turn:

    chat  -> (nothing) | pairs | system pairs
    pairs -> user assistant | pairs user assistant

A generalised parser reads the turns. Where the grammar can't go on, or a cheaper
way may exist, it follows several stacks at once: each turn may be kept, given
another role or deleted, and empty turns may be inserted before it. Finished pairs
are reduced at once, so a stack is told by the symbol on its top. Stacks with equal
tops merge into the one with the smallest cost, then the least list of edits. What
a turn does to the stacks follows from their tops, the differences of their costs,
the turn's role and its fault; these are few, so each case is worked out once. The
stacks share their history, which is given out as soon as all of them agree on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ordered_digests import fold_groups

# The symbol on top of the stack, and what it becomes when a turn by s(ystem), u(ser) or a(ssistant) follows.
BOTTOM, SYSTEM, USER, PAIRS = range(4)
SHIFT = {BOTTOM: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
# From any stack, two insertions and a deletion lead to whatever another one may do next.
MOST_BEHIND = 2 * INSERT + DELETE
EDITS = ("conv_id long, turn long, old_role string, fault string, edit string, role string, text string, cost long")


def insertions(top: int, most: int) -> Iterator[tuple[int, str]]:
    """The tops that up to ``most`` inserted turns lead to, and the initials of the turns' roles."""
    roles = ""
    yield top, roles
    for _ in range(most):
        role = next(r for r in SHIFT[top] if r in ROLES)
        top, roles = SHIFT[top][role], roles + role
        yield top, roles


# For each top: (edits' initials, inserted roles, the turn's new role or '', role that it must have or '', next top, cost).
MOVES = {top: [("D", "", "", "", top, DELETE)] + [
    move for mid, new in insertions(top, 2) for role, after in SHIFT[mid].items()
    for move in [("I" * len(new) + "K", new, "", role, after, INSERT * len(new))]
    + ([("I" * len(new) + "R", new, role, "", after, INSERT * len(new) + REROLE)] if role in ROLES else [])]
    for top in SHIFT}


@cache
def step(stacks: tuple[tuple[int, int], ...], initial: str, fault: str | None) -> tuple[tuple, tuple]:
    """What a turn with this initial of its role, or '', makes of the stacks.

    A stack is (top, cost above the cheapest one); the least list of edits comes
    first. Returns the new stacks, and for each the place of the one that it
    continues and the move.
    """
    best: dict[int, tuple] = {}
    for rank, (top, cost) in enumerate(stacks):
        for move in MOVES[top]:
            edits, _, _, must, after, price = move
            if edits != "D" and (fault in ("blank", "duplicate") or must and must != initial):
                continue
            price += cost + (CUT_OFF if fault == "truncated" and edits != "D" else 0)
            found = (price, rank, edits, move)
            if after not in best or found[:3] < best[after][:3]:
                best[after] = found
    least = min(b[0] for b in best.values())
    # No list of edits begins another one of equal length, so the order of two lists never changes later.
    order = [top for _, top in sorted((b[1:3], top) for top, b in best.items() if b[0] <= least + MOST_BEHIND)]
    return tuple((top, best[top][0] - least) for top in order), tuple((best[top][1], best[top][3]) for top in order)


class Repair:
    """The parser's stacks for one conversation, from its start on."""

    def __init__(self) -> None:
        self.stacks: tuple[tuple[int, int], ...] = ((BOTTOM, 0),)
        # One per stack: (earlier history, move), with a move per turn.
        self.histories: list[tuple | None] = [None]
        self.turns: list[tuple] = []
        self.check_at = 64

    def add(self, turn: tuple) -> None:
        """Read the next turn, (conv_id, turn, role, text, fault)."""
        fault, initial = turn[4], (turn[2] or "")[:1]
        self.stacks, moves = step(self.stacks, initial if initial in ("s", *ROLES) else "", fault)
        self.histories = [(self.histories[i], move) for i, move in moves]
        # The text of a turn that has to go is not needed any more.
        self.turns.append(turn if fault not in ("blank", "duplicate") else (*turn[:3], None, fault))

    def agreed(self) -> list[tuple]:
        """Edits that all stacks share; looked for only when the open turns have doubled."""
        if len(self.turns) < self.check_at:
            return []
        ends, back = self.histories, 0
        while ends[0] is not None and any(e is not ends[0] for e in ends):
            ends, back = [e[0] for e in ends], back + 1
        sure = len(self.turns) - back
        self.check_at = max(64, 2 * back)
        if ends[0] is None:
            return []
        out = self.edits(ends[0], self.turns[:sure])
        self.turns = self.turns[sure:]
        self.histories = [self.cut(history, back) for history in self.histories]
        return out

    def cut(self, history: tuple, keep: int) -> tuple | None:
        """The last ``keep`` moves of a history."""
        moves = []
        for _ in range(keep):
            history, move = history
            moves.append(move)
        new = None
        for move in reversed(moves):
            new = (new, move)
        return new

    def edits(self, history: tuple | None, turns: list[tuple]) -> list[tuple]:
        """A row of ``EDITS`` for every edit of a history over its turns."""
        moves, out = [], []
        while history is not None:
            history, move = history
            moves.append(move)
        for (conv, turn, role, text, fault), (edits, new, other, *_) in zip(turns, reversed(moves), strict=True):
            out += [(conv, None, None, None, "I", ROLES[r], "", INSERT) for r in new]
            kind = edits[-1]
            extra = CUT_OFF if fault == "truncated" and kind != "D" else 0
            after = {"D": (None, None, DELETE), "K": (role, text, extra), "R": (ROLES.get(other), text, REROLE + extra)}[kind]
            out.append((conv, turn, role, fault, kind, *after))
        return out

    def finish(self, conv: int | None) -> list[tuple]:
        """The remaining edits, with what has to be inserted at the end."""
        ends = []
        for rank, ((top, cost), history) in enumerate(zip(self.stacks, self.histories, strict=True)):
            for last, new in insertions(top, 2):
                if last in (BOTTOM, PAIRS):
                    ends.append((cost + INSERT * len(new), rank, new, history))
                    break
        _, _, new, history = min(ends, key=lambda e: e[:3])
        return self.edits(history, self.turns) + [(conv, None, None, None, "I", ROLES[r], "", INSERT) for r in new]


def marked_faults(turns: DataFrame) -> DataFrame:
    """Conversations in order, each turn with its first fault: blank, duplicate, truncated or NULL.

    A turn is blank without any character but ASCII white space, a duplicate when
    an earlier turn has its role and text, and truncated when its last character
    that isn't white space ends no sentence.
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    # Partitioned by conversation once; the search for duplicates and the final order only sort within.
    rows = turns.selectExpr("CAST(conv_id AS long) AS conv_id", "CAST(turn AS long) AS turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy(*order)
    fault = (F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), "blank")
             .when(F.col("seen") > 1, "duplicate")
             .when(~F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")).rlike(r"[.!?]\z"), "truncated"))
    return rows.withColumn("seen", F.row_number().over(same)).withColumn("fault", fault).drop("seen").sortWithinPartitions(
        "conv_id", *order)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of (conv_id, turn, role, text) at the least cost.

    Returns one row per turn and one per inserted turn, in order: the turn's
    number, ``old_role`` and ``fault``, ``edit`` (K keep, R give another role,
    D delete, I insert), the ``role`` and ``text`` it has afterwards (NULL if
    deleted) and its cost. Blank and repeated turns are always deleted. Turns
    follow their number, NULLs first, and equal numbers their role and text. A NULL
    text is blank, a NULL role fits nowhere, and rows without conv_id are one
    conversation. Other columns are ignored.
    """
    names = [c.split()[0] for c in EDITS.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "turn": "Int64"})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, current, out = None, None, []
        for frame in frames:
            ids = [[None if pd.isna(x) else int(x) for x in frame[c]] for c in ("conv_id", "turn")]
            for turn in zip(*ids, frame["role"], frame["text"], frame["fault"], strict=True):
                if current is None or turn[0] != key:
                    out += current.finish(key) if current else []
                    key, current = turn[0], Repair()
                current.add(turn)
                out += current.agreed()
                if len(out) > 5000:
                    yield table(out)
                    out = []
        yield table(out + (current.finish(key) if current else []))

    return marked_faults(turns).mapInPandas(run, EDITS)


class Report:
    """Sums up the edits of one conversation."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.before: str | None = None
        self.lines = hashlib.sha256()
        self.separator = ""

    def add(self, rows: list[tuple]) -> None:
        """Take the next edits, named tuples of ``EDITS``."""
        self.audit.append("".join([row.edit for row in rows]))
        for row in rows:
            self.cost += row.cost
            if row.edit != "D":
                self.lines.update(f"{self.separator}{row.role}:{row.text}".encode())
                self.separator = "\n"
            if row.edit == "I":
                continue
            if row.fault:
                self.faults[row.fault] += 1
            initial = (row.old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if not pd.isna(row.turn) and row.turn != self.last:
                self.first = row.turn if self.first is None else self.first
                self.last = row.turn
                self.numbers += 1

    def result(self) -> tuple:
        gaps = int(self.last - self.first) + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.lines.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, neighbours whose roles don't fit, cost, edits and digest.

    ``audit`` joins the edits' initials; ``repaired_sha256`` digests the repaired
    conversation as lines of role, colon and text.
    """
    return fold_groups(repair_conversations(turns), "conv_id", Report,
                       "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                       "audit string, repaired_sha256 string")
