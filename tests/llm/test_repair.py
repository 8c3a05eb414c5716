"""Cheapest repairs against a search through all edits, and conversations of any length."""

import hashlib
import random
import re

import pytest

from gasgrid.llm import repair as module
from gasgrid.llm.repair import faults, repair, repair_summary, repair_turns, summary

GRAMMAR = re.compile(r"(s?(ua)+)?").fullmatch


def every_repair(turns, found, most, at=0, cost=0, audit="", out=()):
    """All repairs up to a price: (cost, audit, turns left)."""
    if cost > most:
        return
    if at == len(turns) and GRAMMAR("".join(r[:1] or "?" for r, _ in out)):
        found.append((cost, audit, out))
    for role in ("user", "assistant"):
        every_repair(turns, found, most, at, cost + 5, audit + "I", (*out, (role, "")))
    if at < len(turns):
        role, text, fault = turns[at]
        every_repair(turns, found, most, at + 1, cost + 2, audit + "D", out)
        if fault not in ("blank", "duplicate"):
            late = 5 * (fault == "truncated")
            every_repair(turns, found, most, at + 1, cost + late, audit + "K", (*out, (role, text)))
            for new in ("user", "assistant"):
                every_repair(turns, found, most, at + 1, cost + late + 1, audit + "R", (*out, (new, text)))


def made_up(dice, n):
    """Made up: turns in any order of roles, some blank, repeated or broken off."""
    roles = ["user", "assistant", "system", "user", "assistant", "tool", ""]
    return [(dice.choice(roles), dice.choice(["a.", "b!", "c?", "d. ", "e", " ", "", "f.\n"]) if dice.random() < .4
             else f"text {i}.") for i in range(n)]


def test_cheapest_repair():
    dice = random.Random(2)
    for case in range(400):
        turns = made_up(dice, case % 7)
        marked = [(*t, f) for t, f in zip(turns, faults(iter(turns)), strict=True)]
        found = []
        every_repair(marked, found, 2 * len(turns))      # deleting all turns is always possible
        cost, audit, out = min(found)
        result = list(repair_turns((i, *t) for i, t in enumerate(turns)))
        *_, got_cost, got_audit, digest = summary(iter(result))
        assert (got_cost, got_audit) == (cost, audit), turns
        assert digest == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_faults():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \n"), ("user", " \n"), ("user", "so"),
             ("user", "so"), ("u", "ser."), ("us", "er."), ("user", "\xa0")]
    assert list(faults(iter(turns))) == [None, "duplicate", None, "blank", "blank", "truncated", "duplicate", None,
                                         None, "truncated"]


@pytest.mark.parametrize("look", [3, 10_000])
def test_long_conversation_is_given_out_early(monkeypatch, look):
    turns = [(i, *t) for i, t in enumerate(made_up(random.Random(5), 3000))]
    monkeypatch.setattr(module, "LOOK", 10_000)
    whole = list(repair_turns(iter(turns)))
    monkeypatch.setattr(module, "LOOK", look)
    read = []
    stream = repair_turns(read.append(t) or t for t in turns)
    assert next(stream) == whole[0] and (len(read) < 100) == (look == 3)
    assert [whole[0], *stream] == whole


def test_conversations_of_a_table(spark, monkeypatch):
    dice = random.Random(9)
    rows = [(c, None if dice.random() < .1 else 2 * i, *t, "x", "x") for c in [*range(60), None]
            for i, t in enumerate(made_up(dice, 1 + dice.randrange(8)))]
    rows += [(99, 0, None, None, "", ""), (98, 3, "user", "Why?", "", ""), (98, 7, "assistant", "So.", "", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, kind string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_summary(frame.repartition(5)).collect()}
    assert len(found) == 63
    assert found[98][:7] == (3, 0, 0, 0, 0, 0, "KK") and found[99][:7] == (0, 1, 0, 0, 0, 2, "D")
    for c in [*range(60), None]:
        turns = sorted((r[1:4] for r in rows if r[0] == c), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        assert found[c] == summary(repair_turns(iter(turns)))
        known = [t[0] for t in turns if t[0] is not None]
        assert found[c][0] == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
    assert repair(frame.limit(0)).collect() == [] and repair_summary(frame.limit(0)).collect() == []
