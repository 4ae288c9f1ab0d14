"""Text operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_copies
from quillcount.llm.line_dedup import drop_repeated_lines
from quillcount.llm.mixing import cycled_weights, mix_sources, repeat_rows
from quillcount.llm.passages import count_windows, own_windows, remove_repeated_passages, with_row_keys
from quillcount.llm.simhash import group_near_copies

SPACE = " \t\n\x0b\f\r"
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def made_up_documents() -> list[tuple]:
    """Documents made up for the test: shared passages and lines, copies, odd white space, empty and null texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "漢字", "x y", "😀"]
    passage = [rng.choice(words) for _ in range(70)]
    docs = []
    for i in range(60):
        body = [rng.choice(words) for _ in range(rng.randint(0, 160))]
        if i % 3 == 0:
            at = rng.randint(0, len(body))
            body[at:at] = passage[rng.randint(0, 12) :]
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "\t ", "  \n"]) for w in body)
        docs.append((i, text + rng.choice(["", "\nThe Same closing line.", "\n  the same closing LINE. \r", "\nÉtude en ut mineur"])))
    copies = [(100 + i, docs[7][1]) for i in range(5)] + [(110, docs[3][1].upper())]
    return docs + copies + [(200, None), (201, ""), (202, " \n\t"), (203, "one"), (204, "long " * 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, 2) for i, t in made_up_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, n_dropped int, size int").repartition(3)


def test_passages_match_brute_force(docs):
    first, want = {}, {}
    for i, text in made_up_documents():
        words = [w for w in (text or "").encode().split()]
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) != i:
                gone[at : at + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        want[i] = (kept, len(words), sum(gone))
    got = remove_repeated_passages(docs)
    assert sorted(got.columns) == sorted([*docs.columns, "n_removed"])
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got.collect()} == want
    assert sum(x[2] for x in want.values()) > 500


def test_lines_match_brute_force(docs):
    first, want = {}, {}
    for i, text in made_up_documents():
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(SPACE).translate(UPPER)
            if len(key) < 10 or first.setdefault(key, i) == i:
                kept.append(line)
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = drop_repeated_lines(docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
    assert sum(x[2] for x in want.values()) > 30


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").translate(UPPER).encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_match_brute_force(docs):
    prints = {i: brute_fingerprint(t) for i, t in made_up_documents()}
    label = brute_groups(prints, 3)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in group_near_copies(docs).collect()}
    assert got == {i: (prints[i], label[i]) for i in prints}


def test_crowded_fingerprints_are_split_and_still_found(spark, monkeypatch):
    from quillcount.llm import simhash
    from quillcount.llm.components import connected_components

    monkeypatch.setattr(simhash, "FULL", 20)
    rng = random.Random(2)
    base = rng.getrandbits(64)
    values = {base ^ sum(1 << b for b in rng.sample(range(24), rng.randint(0, 6))) for _ in range(300)}
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, i) for i, v in prints.items()], "fp long, id long")
    found = {r.node: r.component for r in connected_components(simhash.near_fingerprints(table, 3)).collect()}
    label = brute_groups(prints, 3)
    assert {i: found.get(i, i) for i in prints} == label


def test_mix_meets_targets_and_ceilings(spark):
    rng = random.Random(1)
    rows = [(i, "a b\tc " * rng.randint(1, 9), rng.choice(["s1", "s2", "s2", "s2", None])) for i in range(1500)] + [(9000, None, "s3"), (9001, "", "s3")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(table, cycled_weights(table), epochs=1.5)
    got = mixed.collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    total = {s: sum(size[i] for i, _, x in rows if x == s) for s in ("s1", "s2", "s3", None)}
    # Water-filling by hand: sources in order weigh 3, 1, 2, 3 and stop at twice their size.
    weight, target, free, left = {"s1": 3, "s2": 1, "s3": 2, None: 3}, {}, set(total), 1.5 * sum(total.values())
    while True:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * share >= 2 * total[s]}
        if not over:
            break
        target |= {s: 2 * total[s] for s in over}
        left, free = left - sum(2 * total[s] for s in over), free - over
    target |= {s: weight[s] * share for s in free}
    for source, words in total.items():
        mine = [r for r in got if r.source == source]
        assert all(r.source_size == words and r.target == pytest.approx(target[source]) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[source]) <= 27
    assert all(r["size"] == size[r.doc_id] and r.taken == r["size"] * r.copies <= 2 * r["size"] for r in got)
    assert sorted(got) == sorted(mix_sources(table.repartition(5), cycled_weights(table), epochs=1.5).collect())
    assert repeat_rows(mixed).count() == sum(r.copies for r in got)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, "the very same line"), (1, "the very same line"), (None, "the very same line"), (2, "another long line")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(table).collect()) == [
        (0, ""), (1, "the very same line"), (1, "the very same line"), (2, "another long line")
    ]
    assert group_near_copies(table).where("component_id = 1").count() == 3
    assert remove_repeated_passages(table).where("n_removed > 0").count() == 0
    none = table.where(F.lit(False)).withColumn("source", F.lit("s"))
    for result in (drop_repeated_lines(none), remove_repeated_passages(none), group_near_copies(none), mix_sources(none, cycled_weights(none))):
        assert result.collect() == []


def test_lines_with_mostly_missing_ids(spark):
    rows = [(1, "a line held twice"), (None, "a line held twice\nand one held once")] + [(None, f"line number {i}") for i in range(8)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == sorted(["a line held twice", "and one held once", *(f"line number {i}" for i in range(8))])


def test_near_copies_without_ids_stay_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    rows = [(None, t) for t in texts] + [(None, texts[0]), (2, texts[1]), (1, texts[2]), (3, texts[3]), (3, texts[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.fingerprint, r.component_id) for r in group_near_copies(table).collect()}
    last = (1 << 63) - 1
    assert found == {(f"{brute_fingerprint(t):016x}", i) for t, i in zip(texts, (last, 2, 1, 3, 3), strict=True)}
    kept = [tuple(r) for r in keep_one_of_near_copies(spark, table, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == list(zip((None, 2, 1, 3, 3), texts, strict=True))


def test_texts_without_ids_get_only_their_own_windows(spark):
    copied, twice = [[f"{name}{i}" for i in range(70)] for name in ("copied", "twice")]
    texts = [" ".join([f"start{i}", *twice, f"middle{i}", *(copied if i % 2 else [])]) for i in range(30)]
    rows = [(1, " ".join(copied)), (2, " ".join(copied))] + [(i, t) for t in texts for i in (None, 5)] + [(None, f"{i} " * 60) for i in range(30)] * 2
    table = spark.createDataFrame(rows, "_id long, text string").fillna({"_id": 9})
    keyed, shared = with_row_keys(table, "text")
    sketch = spark.sparkContext.broadcast(count_windows(table, 50, 30))
    lists = own_windows(keyed.select("_id", "_row", "text"), shared, 50, sketch).collect()
    longest = max(len(t.split()) for _, t in rows)
    assert {r._id for r in lists} == {1, 5, 9} and max(len(r._own) for r in lists) <= longest - 49
    first, want = {}, []
    for i, text in sorted(rows, key=lambda r: r[0] or 9):
        words = text.split()
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) != i:
                gone[at : at + 50] = [True] * 50
        want.append((i or 9, " ".join(w for w, g in zip(words, gone, strict=True) if not g), sum(gone)))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.text, r.n_removed) for r in got) == sorted(want)


def test_columns_named_like_helpers_stay(spark):
    # An exported table made up for the test, whose columns begin with an underscore.
    rows = [(1, "x", 7, "a line of some length"), (2, "y", 8, "A line of some length"), (3, None, 9, "another line here")]
    table = spark.createDataFrame(rows, "doc_id long, _id string, _row int, _text string")
    want = {(1, "x", 7), (2, "y", 8), (3, None, 9)}
    for kept in (drop_repeated_lines(table, text_col="_text"), remove_repeated_passages(table, window=3, text_col="_text")):
        assert set(kept.columns) >= set(table.columns)
        assert {(r.doc_id, r._id, r._row) for r in kept.collect()} == want
    mixed = mix_sources(table.withColumnRenamed("_text", "text"), cycled_weights(table, source_col="_id"), source_col="_id")
    assert {(r.doc_id, r._id, r._row) for r in mixed.collect()} == want
