"""Conversation repair against plain versions; all turns here are made up for the test."""

import random
import re
from itertools import product

import pytest

from ledgerlens.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def every_repair(letters, at=0, cost=0, audit="", roles=""):
    """(cost, audit) of every repair that costs no more than deleting all turns, by trying all of them."""
    if cost > 2 * len(letters):
        return
    if at == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for role in "ua":
        yield from every_repair(letters, at, cost + 5, audit + "I", roles + role)
    if at < len(letters):
        letter, broken = letters[at], 5 * letters[at].isupper()
        yield from every_repair(letters, at + 1, cost + 2, audit + "D", roles)
        if letter != "-":
            yield from every_repair(letters, at + 1, cost + broken, audit + "K", roles + letter.lower())
            for role in "ua":
                yield from every_repair(letters, at + 1, cost + 1 + broken, audit + "R", roles + role)


def test_cheapest_repair_equals_trying_all():
    for size in range(5):
        for letters in product("suaxUA-" if size < 4 else "suaU-", repeat=size):
            cost, audit, turns = conv.cheapest_repair("".join(letters))
            assert (cost, audit) == min(every_repair(letters)), letters
            assert len(turns) == len(audit) - audit.count("D")


def test_long_conversations_take_few_steps():
    rng = random.Random(5)
    letters = "".join(rng.choice("uuuaaasUA-x") for _ in range(50_000))
    cost, audit, _ = conv.cheapest_repair(letters)
    assert 0 < cost < 100_000 and len(audit) >= len(letters)


def plain_report(rows):
    """Counts and letters of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0, r or " ", x or (" " if x is None else "")) for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] for _, _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    letters = ""
    for initial, fault in zip(initials, faults, strict=True):
        letter = initial if initial in tuple("sua") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit, turns = conv.cheapest_repair(letters)
    repaired = [(role or rows[at][2], "" if at is None else rows[at][3]) for at, role in turns]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), repaired


@pytest.fixture(scope="module")
def talks():
    """Random conversations with nulls, ties, repeated turns, odd roles and one long conversation."""
    rng = random.Random(3)
    texts = ["Well.", "Well", "Why?", "", " \n", None, "é ü!", "So. \t", "So.\x0b", "no end  ", "x" * 70_000 + "."]
    roles = ["user", "assistant", "system", "tool", "", None]
    rows = [
        (c, rng.choice([None, *range(6)]), rng.choices(roles, [5, 5, 2, 1, 1, 1])[0], rng.choice(texts))
        for c in range(60)
        for _ in range(rng.randint(1, 7))
    ]
    return rows + [(99, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(3_000)]


def test_repairs_equal_the_plain_version(spark, talks):
    frame = spark.createDataFrame([(*row, "p") for row in talks] + [(None, 1, "user", "Lost.", "p")], SCHEMA)
    report, repaired = conv.repair_conversations(frame)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id in {row[0] for row in talks}:
        expected, left = plain_report([row[1:] for row in talks if row[0] == conv_id])
        assert found.pop(conv_id) == expected, conv_id
        assert turns.get(conv_id, []) == left
    assert not found


def test_empty_table(spark):
    report, repaired = conv.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
