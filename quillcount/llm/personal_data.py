"""Find personal data: strict formats first, then identifiers that stand where such data stands."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.work import stored, text_slices
from quillcount.sources.corpus import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Everything but e-mail addresses begins with a digit or plus sign and stays within such a zone.
ZONE = re.compile(r"[0-9][0-9 .()-]*")
IP_FORM = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD_FORM = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE_FORM = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Loose forms of identifiers: what lies around an @, and numbers in groups.
AROUND_AT = re.compile(r"[^\s@<>()\[\]{},;:\"']+@[^\s@<>()\[\]{},;:\"']+")
NUMBER = re.compile(r"[0-9]++(?:[ .()-]{1,2}+[0-9]++)*+")
NOT_DIGIT = re.compile(r"[^0-9]+")
CONTEXT = 60


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int, int]]:
    """Addresses from left to right, found from their @ signs so that other words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield EMAIL, start, free
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str, zones: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of everything in a strict format, by kind, then start."""
    found = list(emails(text))
    for start, end in zones:
        found += [(IP, *m.span()) for m in IP_FORM.finditer(text, start, end) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.groups())]
        for m in CARD_FORM.finditer(text, start, end):
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((CARD, *m.span()))
    found += [(PHONE, *m.span()) for m in PHONE_FORM.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def possible_kinds(value: str) -> list[int]:
    """What an identifier in a loose form could be, by its shape."""
    if "@" in value:
        return [EMAIL]
    digits = len(NOT_DIGIT.sub("", value))
    kinds = [IP] if value.count(".") == 3 and digits >= 4 and value.replace(".", "").isdigit() else []
    return kinds + [CARD] * (12 <= digits <= 19) + [PHONE] * (7 <= digits <= 15)


def lexical_patterns(text: str, start: int, end: int) -> list[str]:
    """The words just around a place: two before it, one on each side, two after it."""
    left = NUMBER.sub("0", text[max(0, start - CONTEXT) : start].lower()).split()[-2:]
    right = NUMBER.sub("0", text[end : end + CONTEXT].lower()).split()[:2]
    patterns = [" ".join([*left, "_"])] if len(left) == 2 else []
    patterns += [" ".join([left[-1], "_", right[0]])] if left and right else []
    return patterns + ([" ".join(["_", *right])] if len(right) == 2 else [])


def identifiers(text: str, zones: list[tuple[int, int]], strict: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """Each strict span, and each loose identifier that overlaps none: place, value, known kind, possible kinds, patterns."""
    for kind, start, end in strict:
        yield start, end, text[start:end].lower(), kind, [kind], lexical_patterns(text, start, end)
    loose = [m.span() for m in AROUND_AT.finditer(text)] if "@" in text else []
    loose += [m.span() for start, end in zones for m in NUMBER.finditer(text, start, end)]
    taken = sorted((start, end) for _, start, end in strict)
    at, reach = 0, 0
    for start, end in sorted(loose):
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        kinds = possible_kinds(text[start:end]) if start >= reach else []
        if kinds:
            yield start, end, text[start:end].lower(), None, kinds, lexical_patterns(text, start, end)


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
IDENTIFIER = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("known", pa.int32()), ("kinds", pa.list_(pa.int32())), ("patterns", pa.list_(pa.string()))]
)


SCANNED = (
    "struct<strict:array<struct<kind:int,start:int,end:int>>,"
    "identifiers:array<struct<start:int,end:int,value:string,known:int,kinds:array<int>,patterns:array<string>>>>"
)


def scan_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The strict spans and all identifiers of each text."""
    spans, names = [f.name for f in SPAN], [f.name for f in IDENTIFIER]
    for column in columns:
        strict, around = [], []
        for _, texts in text_slices(pa.record_batch([column], ["text"])):
            for text in map(bytes.decode, texts):
                zones = [m.span() for m in ZONE.finditer(text)]
                found = strict_spans(text, zones) if zones or "@" in text else []
                strict.append([dict(zip(spans, s, strict=True)) for s in found])
                around.append([dict(zip(names, i, strict=True)) for i in identifiers(text, zones, found)])
        yield pa.StructArray.from_arrays([pa.array(strict, pa.list_(SPAN)), pa.array(around, pa.list_(IDENTIFIER))], ["strict", "identifiers"])


def score_patterns(graph: DataFrame, known: DataFrame, min_seeds: int, confidence: float) -> DataFrame:
    """``(pattern, kind, score)`` of the patterns that mostly hold identifiers of one kind.

    ``graph(pattern, value, kinds)`` has each pattern's distinct values and
    ``known(value, kind, score)`` what is believed of values. The score is the
    part of a pattern's values believed to be of the kind, a little lowered
    for patterns with few.
    """
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("values"))
    hits = graph.join(known, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("hits")).where(F.col("hits") >= min_seeds)
    score = F.col("hits") / (F.col("values") + 1)
    return hits.join(sizes, "pattern").select("pattern", "kind", score.alias("score")).where(F.col("score") >= confidence)


def discover(graph: DataFrame, seeds: DataFrame, rounds: int, min_seeds: int, confidence: float) -> DataFrame:
    """``(value, kind)`` of identifiers that no strict format fits, found from the patterns around known ones.

    Each round scores the patterns by the values known so far, then believes
    every value of a possible kind as much as its best pattern.
    """
    known = seeds
    for _ in range(rounds):
        patterns = score_patterns(graph, known, min_seeds, confidence)
        possible = graph.join(patterns, "pattern").where(F.array_contains("kinds", F.col("kind")))
        best = possible.groupBy("value").agg(F.max(F.struct("score", (-F.col("kind")).alias("first"))).alias("best"))
        new = best.select("value", (-F.col("best.first")).alias("kind"), "best.score").join(seeds, "value", "left_anti")
        known = stored(seeds.unionByName(new), "known-identifiers")
    return known.join(seeds, "value", "left_anti").select("value", "kind")


def find_personal_data(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", rounds: int = 3, min_seeds: int = 5, confidence: float = 0.5
) -> DataFrame:
    """``(id, strict, found)``: the personal data in each text, as spans of code points.

    ``strict`` has all e-mail addresses, IP addresses, card numbers and phone
    numbers in a strict format. They are the seeds: patterns of words that
    surround at least ``min_seeds`` different ones, and little else, mark
    further identifiers, which show further patterns. ``found`` has the
    identifiers discovered so, none of which overlaps a strict span.

    Every row gives one row, also where ids repeat or are null. Null and
    empty texts hold nothing. Other columns are ignored.
    """
    seen = F.arrow_udf(scan_texts, SCANNED)(text_col)
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), seen.alias("seen"))
    # Once written, a row's number is fixed.
    rows = stored(read.select("row", "id", "seen.*"), "scanned-texts")
    places = rows.select("row", F.explode("identifiers").alias("at")).select("row", "at.*").withColumn("value", F.xxhash64("value"))
    graph = stored(
        places.select("value", "known", "kinds", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value").agg(F.max("known").alias("known"), F.max("kinds").alias("kinds")),
        "pattern-graph",
    )
    seeds = stored(graph.where("known is not null").groupBy("value").agg(F.max("known").alias("kind")).withColumn("score", F.lit(1.0)), "seeds")
    new = discover(graph.drop("known"), seeds, rounds, min_seeds, confidence)
    span = F.struct("kind", "start", "end")
    found = places.where("known is null").join(new, "value").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    return rows.join(found, "row", "left").select("id", "strict", F.coalesce("found", F.expr("filter(strict, s -> false)")).alias("found"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind, then start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    part = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), part), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of each kind is in a strict format, a digest of those spans, and all spans found."""
    counts = [
        F.expr(f"cast(size(filter(strict, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS)
    ]
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
        spans_text(F.concat("strict", "found")).alias("spans"),
    )
