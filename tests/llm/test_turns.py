"""Conversation repair against a search through all possible edits."""

import hashlib
import heapq
import random
import re

from quillcount.llm import turns

LEGAL = re.compile("(s?(ua)+)?")


def search_all_edits(initials, faults):
    """The first edit sequence, by cost and then text, that gives a legal conversation."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(initials) and LEGAL.fullmatch(roles):
            return cost, audit
        if len(roles) < len(initials) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (initials[at] or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + role))
    raise AssertionError


def test_edits_match_a_full_search():
    rng = random.Random(3)
    for _ in range(150):
        n = rng.randint(0, 4)
        initials = [rng.choice(["u", "a", "s", "u", "a", "t", ""]) for _ in range(n)]
        faults = [rng.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert turns.cheapest_edits(initials, faults) == search_all_edits(initials, faults), (initials, faults)


def test_repairs(spark):
    # Turns made up for the test, with missing ids, numbers, roles and texts.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "Cut off in the"), (2, 5, "assistant", " \t"),
        (3, None, None, None), (3, None, "user", "What?"),
        (None, 0, "user", "Alone."), (None, 0, "user", "Alone."),
        *[(5, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1501)],
    ]
    talk = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, alone string").repartition(4)
    named = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id int")
    found = turns.repair_digests(talk, named).collect()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in found if r.conv_id != 5}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "KDKD"),
        3: (0, 1, 0, 0, 1, 7, "DKI"),
        7: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert len(found) == 7
    digest = {r.conv_id: r.repaired_sha256 for r in found}
    assert digest[7] == hashlib.sha256(b"").hexdigest()
    assert digest[3] == hashlib.sha256(b"user:What?\nassistant:").hexdigest()
    long = next(r for r in found if r.conv_id == 5)
    assert (long.cost, long.audit) == (3, "K" * 1501 + "I")


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.repair_conversations(empty).collect() == []
