"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from ledgerlens.llm.conversation_repair import Repair, repair_conversations, repair_report, step

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then of their list."""
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, done = heapq.heappop(heap)
        roles = "".join(r[0] for r, _ in done)
        if at == len(turns) and SOUND.fullmatch(roles):
            # Insertions and deletions in another order cost the same; the heap gives the least list first.
            return cost, audit, list(done)
        if (at, roles, audit) in seen or not any(SOUND.fullmatch(roles + t) for t in ("", "a", "ua")):
            continue
        seen.add((at, roles, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, done))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, (*done, (other, text))))
    raise AssertionError


def test_repairs_are_the_cheapest():
    pick = random.Random(6)
    for _ in range(400):
        turns = [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool"]), f"t{i}",
                  pick.choice([None, None, None, "blank", "duplicate", "truncated"])) for i in range(pick.randint(0, 6))]
        repair = Repair()
        for i, (role, text, fault) in enumerate(turns):
            repair.add((1, i, role, text, fault))
        edits = repair.finish(1)
        got = sum(e[7] for e in edits), "".join(e[4] for e in edits), [(e[5], e[6]) for e in edits if e[4] != "D"]
        assert got == cheapest(turns), turns


def test_long_conversations_are_given_out_in_parts():
    pick = random.Random(2)
    turns = [(1, i, pick.choice(["user", "assistant", "system"]), f"t{i}", pick.choice([None, None, "truncated", "blank"]))
             for i in range(5000)]
    whole, parts, out, most = Repair(), Repair(), [], 0
    whole.check_at = 10 ** 9
    for turn in turns:
        whole.add(turn)
        parts.add(turn)
        out += parts.agreed()
        most = max(most, len(parts.turns))
    assert out + parts.finish(1) == whole.finish(1)
    assert most < 200


def test_few_steps_cover_all_turns():
    """The stacks take few forms, so the steps between them can be kept, whatever roles the turns have."""
    start = Repair().stacks
    found, waiting = {start}, [start]
    while waiting:
        stacks = waiting.pop()
        for initial in ("s", "u", "a", ""):
            for fault in (None, "blank", "duplicate", "truncated"):
                after = step(stacks, initial, fault)[0]
                if after not in found:
                    found.add(after)
                    waiting.append(after)
    assert len(found) < 500
    steps, pick, repair = step.cache_info().currsize, random.Random(4), Repair()
    for i in range(3000):
        role = pick.choice(["system", "user", "assistant", None, "", chr(pick.randint(200, 9000))])
        repair.add((1, i, role, "text", pick.choice([None, "blank", "duplicate", "truncated"])))
    assert step.cache_info().currsize == steps


def test_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi.", 1), (1, 3, "assistant", "Yes?", 1), (2, 0, "user", None, 1), (2, None, None, "x.", 1),
            (3, 0, "user", "Same.", 1), (3, 0, "user", "Same.", 1), (3, 1, "assistant", "no end ", 1),
            (None, 5, "assistant", "Alone!", 1), (4, 0, "user", "Long. " * 100_000, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit int")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    def digest(s):
        return hashlib.sha256(s.encode()).hexdigest()

    assert found[1] == (2, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Yes?"))
    assert found[2] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert found[3] == (0, 0, 1, 1, 1, 6, "DDD", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 2, "D", digest(""))
    assert found[4][:7] == (0, 0, 0, 0, 0, 2, "D")
    assert repair_conversations(turns).count() == len(rows)
    assert repair_report(turns.limit(0)).count() == 0
