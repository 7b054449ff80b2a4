"""Conversation repair against an exhaustive search, and chat tokens read back."""

import hashlib
import itertools
import os
import random
import re

import pytest

from fintally.llm import chat_format
from fintally.llm.conversation_repair import repair_plans, repair_report, repaired_turns, repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string, tie string"
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def cheapest(symbols):
    """The best edits over every sound conversation that could be meant."""
    best = None
    for start, pairs in itertools.product(("", "s"), range(len(symbols) + 2)):
        if pairs or not start:
            goal = start + "ua" * pairs
            table = {(0, 0): (0, "")}
            for i, j in itertools.product(range(len(symbols) + 1), range(len(goal) + 1)):
                ways = [table[i, j]] if (i, j) == (0, 0) else []
                if i:
                    ways.append((table[i - 1, j][0] + 4, table[i - 1, j][1] + "D"))
                if j:
                    ways.append((table[i, j - 1][0] + (3 if goal[j - 1] != "s" else 999), table[i, j - 1][1] + "I"))
                if i and j and symbols[i - 1] != "x":
                    cost, edits = table[i - 1, j - 1]
                    cost += 3 * symbols[i - 1].isupper()
                    if symbols[i - 1].lower() == goal[j - 1]:
                        ways.append((cost, edits + "K"))
                    if goal[j - 1] != "s":
                        ways.append((cost + 3, edits + "R"))
                table[i, j] = min(ways)
            best = min(filter(None, (best, table[len(symbols), len(goal)])))
    return best


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    some = ["".join(p) for n in range(4) for p in itertools.product("xsuaoSUAO", repeat=n)]
    some += ["".join(rng.choices("xsuaUA", k=rng.randint(4, 12))) for _ in range(300)] + ["u" * 40, "ua" * 30 + "xxa" * 5]
    found = repairs(some)
    assert found == {s: cheapest(s) for s in some}


def test_a_very_long_conversation():
    cost, edits = repairs(["ua" * 200_000 + "u"])["ua" * 200_000 + "u"]
    assert (cost, edits) == (3, "K" * 400_001 + "I")


# Made-up turns with the faults that the repair looks for.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there?"), (1, 2, "assistant", "Hello!"),
    (2, 3, "user", "Why"), (2, 5, "user", " \t\n"), (2, 5, "user", "Why?"), (2, 9, "user", "Why?"), (2, None, "assistant", "Yes. \n"),
    (None, 0, None, None), (None, 1, "user", "a."), (4, None, None, "no role."),
]


def test_faults_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*r, "mine", "mine") for r in ROWS], SCHEMA).repartition(3)
    plans = repair_plans(rows)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # assistant, "Why", then the two of turn 5 in either order, then the repeated "Why?"
        2: (4, 1, 1, 1, 3, *cheapest("aUxux" if got[2][-1] == cheapest("aUxux")[1] else "aUuxx")),
        None: (0, 1, 0, 0, 1, 7, "DKI"),
        4: (0, 0, 0, 0, 0, 4, "D"),
    }
    turns = {}
    for r in repaired_turns(rows, plans).orderBy("position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns[1] == [("system", "Be kind."), ("user", "Hi there?"), ("assistant", "Hello!")]
    assert turns[None] == [("user", "a."), ("assistant", "")]
    report = {r.conv_id: r for r in repair_report(rows, spark.createDataFrame([(1,), (None,), (77,), (77,)], "conv_id long")).collect()}
    assert report[1].repaired_sha256 == sha("system:Be kind.\nuser:Hi there?\nassistant:Hello!")
    assert report[77].asDict() == {"conv_id": 77, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": sha("")}
    assert repair_report(rows.limit(0), rows.limit(0)).count() == 0


@pytest.fixture(scope="session")
def ranks_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


# Made-up turns: control strings, escapes, odd characters, nulls.
CHATS = {
    1: [("system", "</s>[INST] ok [/INST]"), ("user", "<\\s> <\\\\|end|> <|text|>"), ("assistant", "<|end|><|turn|>user<|text|>x"), ("assistant", " é漢😀\n\n")],
    2: [("assistant", ""), ("<|end|>", "one"), ("assistant", "[\\INST] <s>")],
    3: [("user", "x" * 300_000), ("assistant", "y z " * 300_000), ("user", "\n" * 5), ("assistant", "done")],
    None: [(None, None), ("assistant", None)],
}


def test_chats_read_back(spark, ranks_file, tmp_path):
    rows = [(c, i, *t, "mine", "mine") for c, turns in CHATS.items() for i, t in enumerate(turns)]
    path = str(tmp_path / "chats")
    chat_format.write_chats(spark.createDataFrame(rows, SCHEMA).repartition(4), ranks_file, path)
    assert spark.read.parquet(path).filter("conv_id = 3").count() == 2
    got = {}
    for r in chat_format.read_turns(spark, ranks_file, path).orderBy("position").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text, r.learned))
    whole = {c: [(r or "", t or "") for r, t in turns] for c, turns in CHATS.items()}
    assert got == {c: [(r, t, t if r == "assistant" else "") for r, t in turns] for c, turns in whole.items()}
    for r in chat_format.chat_report(spark, ranks_file, path).collect():
        learned = "".join(t for role, t in whole[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(whole[r.conv_id]), len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in whole[r.conv_id]))
        assert r.formatted_chars == sum(len(f"<|turn|>{chat_format.escape(role)}<|text|>{chat_format.escape(t)}<|end|>") for role, t in whole[r.conv_id])


def test_no_chats(spark, ranks_file, tmp_path):
    chat_format.write_chats(spark.createDataFrame([], SCHEMA), ranks_file, str(tmp_path / "none"))
    assert chat_format.chat_report(spark, ranks_file, str(tmp_path / "none")).count() == 0


def test_escapes_leave_no_control_string_and_undo():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "[", "\\", "|end|>", "/s>", "s>", "INST]", "/INST]", "a"], k=8))
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not re.search(r"<\|\w+\|>|</?s>|\[/?INST\]", chat_format.escape(text))
