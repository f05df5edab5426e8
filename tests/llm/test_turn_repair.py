"""Repaired conversations against a search over all edits, insertions included."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from hashlib import sha256

import pytest

from stacksmith.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, present int, content string"
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def faults(rows):
    """The first fault of each turn."""
    seen, found = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, letters, repaired turns) with the least cost, then the first letters."""
    wrong = faults(rows)

    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        for role in ("user", "assistant") if inserted < 2 else ():
            if (last, role[0]) in NEXT:
                cost, edits, rest = best(i, role[0], inserted + 1)
                ways.append((cost + 5, "I" + edits, ((role, ""), *rest)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits, rest))
            for new, letter, more in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                if wrong[i] not in ("blank", "duplicate") and (last, new[:1]) in NEXT:
                    cost, edits, rest = best(i + 1, new[:1], 0)
                    ways.append((cost + more + 5 * (wrong[i] == "truncated"), letter + edits, ((new, text), *rest)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def made_up_turns(count=400):
    """Invented conversations with roles out of order, repeats, blanks and cut-off ends."""
    draw, rows = random.Random(5), []
    for conv in range(count):
        for k in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No!", f"Why {k}?", f"cut {k}", "", " \n", None, f"Long {k} " * 30 + "."])
            rows.append((conv, None if draw.random() < 0.1 else k + draw.randint(0, 1), role, text))
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (2**60 + 1, 2**55 + 1, "user", "Hi."), (2**60 + 1, 2**55 + 3, "user", "Hi.")]
    return rows


def in_order(rows):
    by_conversation = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append((turn, " " if role is None else role, " " if text is None else text))
    return {conv: sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for conv, own in by_conversation.items()}


def table(spark, rows):
    return spark.createDataFrame([(*r, "k", 1, "c") for r in rows], SCHEMA)


@pytest.mark.parametrize("held", [8_000_000, 300])  # in memory, or in files of a few turns
def test_cheapest_edits(spark, monkeypatch, held):
    monkeypatch.setattr(turn_repair, "SPILL_CHARS", held)
    rows = made_up_turns()
    found = {}
    batches = turn_repair._sorted_turns(table(spark, rows), None, "conv_id", "turn", "role", "text").toPandas()
    for one in turn_repair.conversations(batches[i : i + 7] for i in range(0, len(batches), 7)):
        cost, audit = one.finish()
        found[int(one.key[1:]) if one.key else None] = (cost, audit, tuple(row[1:] for row in one.repaired(audit)))
    assert found == {conv: cheapest(own) for conv, own in in_order(rows).items()}


def test_report(spark):
    rows, legal = made_up_turns(), {"su", "ua", "au"}
    ids = spark.createDataFrame([(1,), (1,), (-5,), (None,)], "conv_id bigint")
    report = {r.conv_id: r for r in turn_repair.repair_report(table(spark, rows), ids).collect()}
    lost = report.pop(-5)
    assert tuple(lost)[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    want = in_order(rows)
    assert report.keys() == want.keys()
    for conv, own in want.items():
        numbers, wrong, (cost, audit, repaired) = [t for t, *_ in own if t is not None], faults(own), cheapest(own)
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(f"{a[1][:1]:1}{b[1][:1]:1}" not in legal for a, b in zip(own, own[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert tuple(report[conv])[1:] == (
            gaps, *(wrong.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(text.encode()).hexdigest()
        )


def test_repaired_turns(spark):
    rows = made_up_turns(60)
    found = defaultdict(list)
    for r in sorted(turn_repair.repair_turns(table(spark, rows)).collect(), key=lambda r: r.place):
        found[r.conv_id].append((r.role, r.text))
    assert found == {c: list(cheapest(own)[2]) for c, own in in_order(rows).items() if cheapest(own)[2]}


def test_no_turns(spark):
    assert turn_repair.repair_report(table(spark, [])).isEmpty() and turn_repair.repair_turns(table(spark, [])).isEmpty()
