"""Repair of small made-up conversations, against every possible sequence of edits."""

import hashlib
import random
import re
from functools import cache

import pytest

from roastery.llm.conversations import audit_conversations, hash_repaired, repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


@cache
def plain_repair(turns):
    """The cheapest edits among all, by extending sequences of edits a letter at a time."""
    found, open_, spare = [], [(0, "", 0, "")], 8
    while open_:
        cost, audit, at, roles = open_.pop()
        if at == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        if cost > 4 * len(turns) or audit.count("I") > spare or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        open_ += [(cost + 3, audit + "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            open_.append((cost + 4, audit + "D", at + 1, roles))
            if turn != "x":
                late = 3 * turn.isupper()
                open_ += [(cost + late, audit + "K", at + 1, roles + turn.lower())]
                open_ += [(cost + late + 3, audit + "R", at + 1, roles + r) for r in "ua"]
    return min(found)


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(4)
    for n in range(6):
        for _ in range(60):
            turns = "".join(draw.choices("suaSUAox", k=n))
            assert repair(turns) == plain_repair(turns), turns


def test_blocks_of_turns_change_nothing(monkeypatch):
    from roastery.llm import conversations

    draw = random.Random(9)
    cases = ["".join(draw.choices("suauauaUAox", k=draw.randint(2, 14))) for _ in range(200)]
    whole = [repair(c) for c in cases]
    monkeypatch.setattr(conversations, "WHOLE_TURNS", 1)
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 3)
    assert [repair(c) for c in cases] == whole
    cost, audit = repair("ua" * 20_000 + "u")
    assert cost == 3 and audit == "K" * 40_001 + "I"


# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!"),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "No end"),
    (3, None, "user", None), (3, None, None, "Who?"),
    (4, 5, "user", " \n"),
    (None, 1, "user", "One."), (None, 2, "assistant", "Two.\n"),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, report string, part int")


def test_reports_and_repaired_turns(spark, turns):
    audits = audit_conversations(turns, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long"))
    reports = {r.conv_id: tuple(r.report) for r in audits.collect()}
    assert reports == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 1, 0, 0, 0, 4, "D"),
        9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = {}
    for r in sorted(repair_conversations(turns, audits).collect(), key=lambda r: (str(r.conv_id), r.turn)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired == {1: ["system:Be kind.", "user:Hello?", "assistant:Yes!"], 2: ["user:Hi.", "assistant:No end"], None: ["user:One.", "assistant:Two.\n"]}
    hashes = {r.conv_id: r.repaired_sha256 for r in hash_repaired(turns, audits).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(repaired.get(k, [])).encode()).hexdigest() for k in reports}


def test_inserted_and_changed_roles(spark):
    rows = [(1, 1, "assistant", "First."), (1, 2, "assistant", "Second."), (1, 3, "tool", "Third."), (1, 4, "assistant", "Fourth.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = audit_conversations(turns)
    assert audits.first().report.audit == repair("aaoa")[1]
    found = [r.role for r in repair_conversations(turns, audits).orderBy("turn").collect()]
    assert found == ["user", "assistant"] * (len(found) // 2)


def test_no_conversations(spark, turns):
    none = turns.limit(0)
    assert audit_conversations(none).count() == 0 and hash_repaired(none, audit_conversations(none)).count() == 0
