"""Chat formatting as an exact round trip. All turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerlens.llm.chat_template import format_turn, format_turns, parse, read_back

PARTS = ["[INST] ", " [/INST]", "[INST]", "[/INST]", "</s>", "<\\/s>", "<<SYS>>", "<</SYS>>", "<\\<SYS>>", "[ROLE]", "[TEXT]",
         "[\\\\/INST]", "[/ROLE]", "\\", "<", "[", " ", "ok", "\n", "é字"]


def test_any_mix_of_marks_reads_back():
    pick = random.Random(8)
    for _ in range(4000):
        turns = [(pick.choice(["system", "user", "assistant", "tool", "", "a[TEXT]b", "x</s>\n"]),
                  "".join(pick.choices(PARTS, k=pick.randint(0, 7)))) for _ in range(pick.randint(1, 4))]
        text = "".join(format_turn(*t)[0] for t in turns)
        found = list(parse(text))
        assert [f[:2] for f in found] == turns


def test_only_conflicting_texts_are_escaped():
    assert format_turn("user", "what does </s> mean?")[0] == "[INST] what does </s> mean? [/INST]"
    assert format_turn("assistant", "it ends </s> a turn")[0] == "it ends <\\/s> a turn</s>"


def test_odd_conversations(spark):
    rows = [(1, 1, "assistant", "b</s>c", "x"), (1, 0, "user", "a", "x"), (2, None, None, None, "x"), (2, 0, "user", "", "x"),
            (3, 0, "assistant", "long " * 300_000, "x"), (4, 0, "user", "same", "x"), (4, 0, "user", "same", "x"),
            (None, 0, "assistant", "no key", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in read_back(format_turns(turns)).collect()}
    by_conv = {}
    for c, _, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        by_conv.setdefault(c, []).append((role or "", text or ""))
    assert set(found) == set(by_conv)
    for c, own in by_conv.items():
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[c]["n_turns"] == len(own)
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    total = format_turns(turns).agg(F.sum(F.length("formatted"))).first()[0]
    assert sum(r["formatted_chars"] for r in found.values()) == total
    assert read_back(format_turns(turns.limit(0))).count() == 0
