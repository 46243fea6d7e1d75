"""Conversation repair against all edit sequences of small conversations, spelled out."""

import random
import re
from itertools import product

import pytest

from trendloom.llm import conversations
from trendloom.llm.conversations import Audits, audit_conversations, cheapest_audits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def every_audit(roles: str, marks: str):
    """(price, audit) of all edit sequences with up to two insertions in a row."""
    options = []
    for role, mark in zip(roles, marks, strict=True):
        more = 3 if mark == "t" else 0
        kept = [("K", role, more), ("R", "u", 3 + more), ("R", "a", 3 + more)] if mark != "-" else []
        options.append([("D", "", 4), *kept])
    added = [("", "", 0), *(("I", r, 3) for r in "ua"), *(("II", r + s, 6) for r in "ua" for s in "ua")]
    for edits in product(added, *[o for option in options for o in (option, added)]):
        if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
            yield sum(e[2] for e in edits), "".join(e[0] for e in edits)


@pytest.mark.parametrize("modulus", [Audits.MODULUS, 5])  # 5: hashes collide all the time
def test_cheapest_audits(monkeypatch, modulus):
    monkeypatch.setattr(Audits, "MODULUS", modulus)
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(0, 3)
        roles, marks = "".join(rng.choices("suax", k=n)), "".join(rng.choices("-t..", k=n))
        found = cheapest_audits(roles, marks, "")
        assert min(found[end] for end in ("", "a") if end in found) == min(every_audit(roles, marks)), (roles, marks)


def test_order_of_shared_audits():
    rng, audits, nodes = random.Random(2), Audits(), {"": 0}
    for _ in range(400):
        start = rng.choice(list(nodes))
        word = start + rng.choice("DIKR")
        nodes.setdefault(word, audits.add(nodes[start], word[-1]))
    assert all(audits.spell(node) == word for word, node in nodes.items())
    words = rng.sample(list(nodes), 60)
    assert all(audits.less(nodes[a], nodes[b]) == (a < b) for a in words for b in words)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up turns: missing, null, repeated and misplaced ones, and a long conversation."""
    made = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
            (2, 0, "user", "Same."), (2, 1, "user", "Same."), (2, 2, "assistant", "Cut of"), (2, 2, "assistant", "Cut of"),
            (3, None, None, None), (4, 5, "assistant", "Alone."), (None, 1, "user", "Nobody?"), (None, 2, "assistant", " Yes. \n")]
    rng = random.Random(3)
    made += [(9, i, rng.choice(["user", "assistant", "critic"]), rng.choice(["a.", "b.", f"{i}.", f"{i}", ""])) for i in range(50)]
    return spark.createDataFrame([(*r, "own column") for r in made], SCHEMA)


def test_repair(rows, monkeypatch):
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(rows).collect()}
    assert found[1] == (1, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (0, 0, 2, 1, 2, 4 + 4 + 3, "KDKD")
    assert found[3] == (0, 1, 0, 0, 0, 4, "D") and found[4] == (0, 0, 0, 0, 0, 3, "IK") and found[None][-2:] == (0, "KK")
    monkeypatch.setattr(conversations, "STRETCH", 3)
    audits = audit_conversations(rows)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == found
    turns: dict = {}
    for r in repair_conversations(rows, audits).collect():
        turns.setdefault(r.conv_id, {})[r.place] = (r.role, r.text)
    assert turns[2] == {0: ("user", "Same."), 1: ("assistant", "Cut of")}
    assert turns[4] == {0: ("user", ""), 1: ("assistant", "Alone.")} and 3 not in turns
    for own in turns.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(own[i][0][0] for i in range(len(own))))


def test_no_turns(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).count() == 0
    assert repair_conversations(empty, audit_conversations(empty)).count() == 0
