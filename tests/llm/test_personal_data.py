"""Personal data: strict formats against their plain patterns, and discovery from contexts."""

import random
import re

from quillcount.llm import personal_data as pii

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    """All matches of the plain patterns, those that fail their check left out."""
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            fits = [
                True,
                all(int(part) <= 255 for part in m[0].split(".")) if kind == 1 else True,
                16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                8 <= len(digits) <= 15,
            ]
            if fits[kind]:
                out.append((kind, *m.span()))
    return out


def strict(text):
    return pii.strict_spans(text, [m.span() for m in pii.ZONE.finditer(text)])


def test_strict_formats_match_plain_patterns():
    rng = random.Random(8)
    # Made-up identifiers, torn apart and run together.
    parts = ["a.b@c.de", "@", "x@y", "é@mail.example.com", "10.0.0.255", "1.2.3.4.5.6.7.8", "0001.2.3.300", "4111 1111 1111 1111",
             "4111111111111111", "-", " ", ".", "+1 (243) 555-5526", "+", "7", "(", ")", "😀", "word", "+44.20.7946.0958", "\n", "\t"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        want = plain_spans(text)
        assert strict(text) == want, text
        found += len(want)
    assert found > 10_000


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "1 " * 300_000, "a" * 300_000 + "@", "+1((" * 100_000, "a@" * 200_000, "1.2." * 100_000):
        strict(text)


def made_up_contacts():
    """Made-up notes: valid numbers and addresses in two phrasings, and others that no strict format fits."""
    rng = random.Random(1)
    rows = []
    for i in range(60):
        rows.append((i, f"Please call me on +1 (243) 555-{rng.randint(1000, 9999)} after noon. Order number {rng.randint(10**8, 10**9)} is late."))
    rows += [(100 + i, f"Please call me on 555 {rng.randint(1000, 9999)} {i} after noon.") for i in range(9)]
    # Seen only where the phrase before shows what they are; this gives the second phrasing its seeds.
    rows += [(200 + i, f"Please call me on 0207 {946000 + i} weekdays only.") for i in range(9)]
    return [*rows, (300, None), (301, ""), (301, "Nothing here."), (None, "Please call me on 555 0000 1 after noon.")]


def test_discovers_identifiers_from_contexts(spark):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in made_up_contacts()], "doc_id int, text string, row int, value string").repartition(3)
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == len(made_up_contacts())
    texts = dict(made_up_contacts())
    for r in rows:
        found = [(pii.KINDS[s.kind], texts[r.id][s.start : s.end]) for s in r.found]
        if r.id is None or 100 <= r.id < 300:
            assert len(found) == 1 and found[0][0] == "phone" and found[0][1] in texts[r.id].split(" on ")[1], (r, found)
        else:
            assert found == [], (r, found)
        assert len(r.strict) == (r.id is not None and r.id < 60)


def test_no_texts(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
