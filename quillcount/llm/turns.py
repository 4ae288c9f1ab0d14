"""Repair conversations: the cheapest edits that make the roles alternate."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
#: Audit letters in ASCII order; their digits keep that order, and 0 stands for the end.
LETTERS = "DIKR"
DIGIT = {letter: k + 1 for k, letter in enumerate(LETTERS)}
BITS = 3
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: What may come next: a role's initial leads from one state to another.
NEXT = {
    "start": {"s": "system said", "u": "user said"},
    "system said": {"u": "user said"},
    "user said": {"a": "answered"},
    "answered": {"u": "user said"},
}
ROLES = {"u": "user", "a": "assistant"}
#: Inserted turns that lead from one state to another. More in a row never help.
INSERTS = {
    "start": ("user said", "answered"),
    "system said": ("user said", "answered"),
    "user said": ("answered",),
    "answered": ("user said",),
}


def first_faults(turns: list[dict]) -> list[str]:
    """``blank``, ``duplicate``, ``truncated`` or nothing for each turn."""
    seen, faults = set(), []
    for turn in turns:
        text = turn["text"].rstrip(SPACE)
        said = (turn["role"], turn["text"])
        faults.append("blank" if not text else "duplicate" if said in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(said)
    return faults


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The least cost of a legal conversation, and the audit of its edits.

    Each way to finish the conversation has one integer: its high digits are
    the cost, and below them stand the audit's letters, first letter highest,
    in a field of fixed width filled up with zeros. So the least integer has
    the least cost and, at equal cost, the audit that is first in ASCII order.
    The turns are taken from the last to the first, with one integer for each
    state that the conversation can be in.
    """
    # Every turn has one letter, and at most two turns are inserted before it or at the end.
    width = BITS * (3 * len(initials) + 3)
    field = (1 << width) - 1
    top = width - BITS

    def before(letter: str, cost: int, rest: int) -> int:
        return (((rest >> width) + cost) << width) | (DIGIT[letter] << top) | ((rest & field) >> BITS)

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        out = {}
        for state, reached in INSERTS.items():
            ways = [best[state]] if state in best else []
            for count, after in enumerate(reached, 1):
                if after in best:
                    way = best[after]
                    for _ in range(count):
                        way = before("I", INSERT, way)
                    ways.append(way)
            out[state] = min(ways)
        return out

    rest = with_inserts({"start": 0, "answered": 0})
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        best = {}
        for state, after in NEXT.items():
            ways = [before("D", DELETE, rest[state])]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                if initial in after:
                    ways.append(before("K", KEEP + extra, rest[after[initial]]))
                ways += [before("R", REROLE + extra, rest[after[role]]) for role in ROLES if role in after]
            best[state] = min(ways)
        rest = with_inserts(best)
    least, audit = rest["start"], []
    for shift in range(top, -1, -BITS):
        digit = least >> shift & (1 << BITS) - 1
        if not digit:
            break
        audit.append(LETTERS[digit - 1])
    return least >> width, "".join(audit)


def apply_edits(turns: list[dict], audit: str) -> list[dict]:
    """The turns after the edits. What came before fixes the role of a new or changed turn."""
    state, out, rest = "start", [], iter(turns)
    for letter in audit:
        turn = {"text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        initial = turn["role"][:1] if letter == "K" else next(role for role in ROLES if role in NEXT[state])
        out.append({"role": turn["role"] if letter == "K" else ROLES[initial], "text": turn["text"]})
        state = NEXT[state][initial]
    return out


REPAIRED = pa.struct([("role", pa.string()), ("text", pa.string())])
FIELDS = [
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(REPAIRED)),
]
SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def repair(turns: list[dict]) -> tuple:
    """One conversation's faults and repair, in the order of ``FIELDS``."""
    faults, initials = first_faults(turns), [turn["role"][:1] for turn in turns]
    cost, audit = cheapest_edits(initials, faults)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, apply_edits(turns, audit)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation in ``turns(conv_id, turn, role, text)``, and its cheapest repair.

    A legal conversation is empty, or an optional system turn and then user
    and assistant turns in alternation. A turn may be kept (K, free), given
    the other role (R, 3) or deleted (D, 4), and an empty user or assistant
    turn may be inserted anywhere (I, 3). Blank and repeated turns must go;
    a truncated turn that stays costs 3 more. ``audit`` has the edits' letters
    in order and ``repaired`` the turns that result.

    Turns are in order of ``turn``, missing numbers first, then role and text.
    Null roles and texts are empty. ``conversations(conv_id)`` may name
    conversations that have no turns left: they get zeros and an empty audit.
    A turn without ``conv_id`` is a conversation by itself, with a null id.
    Other columns are ignored. Each conversation is put together in one task,
    whose time grows with the square of its turns for very long ones.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    number = F.col("turn").cast("long")
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), alone, number.alias("turn"), F.struct(number.alias("turn"), text("role"), text("text")).alias("said"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        said = said.unionByName(named, allowMissingColumns=True)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    # Nulls are not collected, so a conversation that is only named has no turns.
    talks = said.groupBy("conv_id", "alone").agg(gaps.alias("gaps"), F.sort_array(F.collect_list("said")).alias("turns")).drop("alone")

    def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [repair(talk.as_py()) for talk in part.column(2)]
                columns = zip(*rows, strict=True)
                arrays = [pa.array(list(c), kind) for c, (_, kind) in zip(columns, FIELDS, strict=True)]
                yield pa.record_batch([part.column(0), part.column(1), *arrays], ["conv_id", "gaps", *(name for name, _ in FIELDS)])

    return talks.mapInArrow(repair_batches, SCHEMA)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repairs with a digest of each repaired conversation, its turns as ``role:text`` lines."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
