"""The longest passages that several files have in common.

A passage is a run of words of a file's whole text. Its files are those that
hold it, and it is *maximal* if every longer passage around it has fewer.

Names for passages of ``shortest``, twice, four times ... as many words are
built by doubling: the name of a passage comes from the names of its halves.
Two names, overlapping if need be, then name a passage of any length. That is
how a search by halves finds where the number of files drops as a passage
grows to the right. Only places where something can begin are searched: where
all files go on alike to the left, no maximal passage starts.

So the number of steps grows with the logarithm of the longest shared
passage, and no step gathers a file or the copies of a passage in one task.

Most of a corpus is said once. Before any passage is named, each run of
``shortest`` words is known by a mark: the least hash of the shorter runs in
it. Neighbours mostly have the same mark, so there are about three times fewer
marks than words. Equal runs have equal marks, so only text whose mark occurs
again is looked at further.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcount.functions.text import plain_words
from quillcount.operators.ranking import dense_ids
from quillcount.session import written

#: Lines of a file, by their numbers, whose words are kept in one row.
LINES_TOGETHER = 1024
#: Words that may be shared are stored in blocks of so many places.
BLOCK_WORDS = 4096


def _using(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _name(text: Column) -> Column:
    return F.unhex(F.md5(text))


def file_words(phrases: DataFrame) -> DataFrame:
    """``(text, file_path, run, words)``: the words of neighbouring lines of ``phrases(file_path, line_no, phrase)``, repeated lines once."""
    lines = phrases.withColumn("run", F.floor(F.col("line_no") / LINES_TOGETHER)).repartition("file_path", "run").distinct()
    lines = lines.select("file_path", "run", "line_no", plain_words(F.col("phrase")).alias("words")).where(F.size("words") > 0)
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "words")))
    runs = lines.groupBy("file_path", "run").agg(F.flatten(F.transform(in_order, lambda line: line["words"])).alias("words"))
    return runs.select(F.monotonically_increasing_id().alias("text"), "file_path", "run", "words")


def placed_texts(phrases: DataFrame, shortest: int) -> tuple[DataFrame, DataFrame]:
    """``(text, words)`` and ``(text, file, start)``: texts that hold each run of ``shortest`` words of a file once, and their places.

    Where the words of one row end, a short text of their last words and of
    those that follow in the file holds the runs that go on across.
    """
    around = shortest - 1
    n = F.size("words")
    last = F.slice("words", F.greatest(n - around + 1, F.lit(1)), around)
    runs = file_words(phrases).select("*", n.alias("n"), F.slice("words", 1, around).alias("first"), last.alias("last"))
    runs = written(runs, "file-words")
    ids = dense_ids(runs.select("file_path").distinct(), [F.asc("file_path")], "file")
    along = Window.partitionBy("file").orderBy("run")
    ends = runs.select("text", "file_path", "run", "n", "first", "last").join(ids, "file_path").select(
        "text", "file", "n", F.size("last").alias("n_last"),
        F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.concat("last", F.slice(F.flatten(F.collect_list("first").over(along.rowsBetween(1, around))), 1, around)).alias("words"),
    )
    ends = written(ends, "file-places")
    across = (-1 - F.col("text")).alias("text")
    texts = runs.select("text", "words").unionByName(ends.select(across, "words")).where(F.size("words") >= shortest)
    places = ends.select("text", "file", "start").unionByName(ends.select(across, "file", (F.col("start") + F.col("n") - F.col("n_last")).alias("start")))
    return texts, places


def text_marks(words: Column, shortest: int) -> Column:
    """Array of ``(mark, first, last)``: neighbouring runs of ``shortest`` words, by where they begin (from 0), with the same mark."""
    begins = lambda found, more: F.sequence(F.lit(0), F.size(found) - 1 - more)
    joined = lambda found, by: F.transform(begins(found, by), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + by)))
    hashes, short = F.transform(words, lambda word: F.xxhash64(word)), 1
    while 3 * short <= shortest:
        hashes, short = _using(hashes, lambda found: joined(found, short)), 2 * short
    more = shortest - short
    least = lambda found: F.transform(begins(found, more), lambda i: F.array_min(F.array(*[F.get(found, i + k) for k in range(more + 1)])))
    changes = lambda marks: F.filter(begins(marks, 0), lambda i: (i == 0) | (F.get(marks, i) != F.get(marks, i - 1)))
    span = lambda marks, first, after: F.struct(F.get(marks, first).alias("mark"), first.alias("first"), (F.coalesce(after, F.size(marks)) - 1).alias("last"))
    spans = lambda marks, at: F.transform(at, lambda first, i: span(marks, first, F.get(at, i + 1)))
    return _using(_using(hashes, least), lambda marks: _using(changes(marks), lambda at: spans(marks, at)))


def repeated_texts(phrases: DataFrame, shortest: int) -> DataFrame:
    """``(file, runs, said)``: the ``(place, name)`` of each run of ``shortest`` words that may occur again, and the ``(place, word)`` in them."""
    texts, places = placed_texts(phrases, shortest)
    marks = written(texts.select("text", F.explode(text_marks(F.col("words"), shortest)).alias("m")).select("text", "m.*"), "text-marks")
    again = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    spans = marks.join(again, "mark", "left_semi").groupBy("text").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    found = texts.join(spans.join(places, "text"), "text")
    begins = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"] + (shortest - 1)))))
    place = lambda i: (F.col("start") + i).alias("place")
    runs = F.transform(begins, lambda i: F.struct(place(i), _name(F.array_join(F.slice("words", i + 1, shortest), " ")).alias("name")))
    said = F.transform(inside, lambda i: F.struct(place(i), F.get("words", i).alias("word")))
    return written(found.select("file", runs.alias("runs"), said.alias("said")), "repeated-texts")


def text_blocks(texts: DataFrame) -> DataFrame:
    """``(file, block, said)``: the ``(place, word)`` of ``texts(file, said)`` in order, each once."""
    words = texts.select("file", F.explode("said").alias("at")).groupBy("file", F.floor(F.col("at.place") / BLOCK_WORDS).alias("block"))
    return words.agg(F.array_sort(F.collect_set("at")).alias("said"))


def _count_files(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` of passages that at least two files hold, with the number of ``files``."""
    return rows.join(rows.groupBy(*keys).agg(F.countDistinct("file").alias("files")).where("files > 1"), keys)


def passage_names(level: DataFrame, shortest: int) -> DataFrame:
    """``(size, file, place, name, files)`` of every shared passage of ``shortest``, twice, four times ... as many words.

    ``level(file, place, name)`` has at least the shared ones of ``shortest`` words.
    """
    size, found = shortest, None
    while True:
        level = written(_count_files(level, ["name"]).select(F.lit(size).alias("size"), "file", "place", "name", "files"), "passage-names")
        if found is not None and level.isEmpty():
            return found
        found = level if found is None else found.unionByName(level)
        second = level.select("file", (F.col("place") - size).alias("place"), F.col("name").alias("second"))
        level = level.join(second, ["file", "place"]).select("file", "place", _name(F.concat("name", "second")).alias("name"))
        size *= 2


def possible_starts(names: DataFrame, shortest: int) -> DataFrame:
    """``(file, place, left)`` where a maximal passage may begin; ``left`` names what begins one word earlier, if shared."""
    first = names.where(F.col("size") == shortest).select("file", "place", "name")
    left = first.select("file", (F.col("place") + 1).alias("place"), F.col("name").alias("left"))
    starts = first.join(left, ["file", "place"], "left")
    alike = starts.groupBy("name").agg(F.min("left").alias("least"), F.max("left").alias("most"), (F.count("left") < F.count("*")).alias("some_alone"))
    return starts.join(alike.where("some_alone or least <> most").select("name"), "name").select("file", "place", "left")


def right_ends(names: DataFrame, starts: DataFrame) -> DataFrame:
    """``(file, place, left, low, name, files)``: passages of ``low`` words that lose files however they go on.

    Each row of the search is a start and two lengths, with the number of
    files at both. While any copy of the shorter passage loses files before
    the longer length, all its copies are tried at the length halfway.
    """
    longer = names.select((F.col("size") / 2).cast("int").alias("size"), "file", "place", F.col("files").alias("high_files"))
    rows = starts.join(names, ["file", "place"]).join(longer, ["size", "file", "place"], "left").select(
        "file", "place", "left", "size", F.col("name").alias("head"), F.col("size").alias("low"), (2 * F.col("size")).alias("high"), "name", "files",
        F.coalesce("high_files", F.lit(1)).alias("high_files"),
    )
    ends = None
    while True:
        rows = written(rows, "passage-search")
        if ends is not None and rows.isEmpty():
            return ends
        copies = rows.groupBy("low", "high", "name").agg(F.min("high_files").alias("fewest"), F.max("high_files").alias("most"))
        losing = rows.join(copies, ["low", "high", "name"]).where("fewest < files")
        found = losing.where("high = low + 1 and most < files").select("file", "place", "left", "low", "name", "files")
        ends = found if ends is None else ends.unionByName(found)
        # The passage halfway is named by two of this size: one from its start and one up to its end.
        half = losing.where("high > low + 1").withColumn("middle", F.floor((F.col("low") + F.col("high")) / 2).cast("int"))
        tail = names.select("size", "file", F.col("place").alias("tail_place"), F.col("name").alias("tail"))
        half = half.withColumn("tail_place", F.col("place") + F.col("middle") - F.col("size")).join(tail, ["size", "file", "tail_place"], "left")
        half = half.withColumn("middle_name", _name(F.concat("head", "tail")))
        counts = half.where("tail is not null").groupBy("middle", "middle_name").agg(F.countDistinct("file").alias("middle_files"))
        half = half.join(counts, ["middle", "middle_name"], "left").withColumn("middle_files", F.coalesce("middle_files", F.lit(1)))
        part = lambda low, high, name, files, high_files: F.struct(
            F.col(low).alias("low"), F.col(high).alias("high"), F.col(name).alias("name"), F.col(files).alias("files"), F.col(high_files).alias("high_files")
        )
        parts = F.array(part("low", "middle", "name", "files", "middle_files"), part("middle", "high", "middle_name", "middle_files", "high_files"))
        rows = half.select("file", "place", "left", "size", "head", F.explode(parts).alias("part")).select(
            "file", "place", "left", "size", "head", "part.*"
        ).where("files > 1")


def passage_texts(blocks: DataFrame, passages: DataFrame) -> DataFrame:
    """``passages(file, place, words, files)`` with their text, put together from the blocks that hold it."""
    last = F.col("place") + F.col("words") - 1
    spread = passages.withColumn("block", F.explode(F.sequence(F.floor(F.col("place") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))))
    inside = F.filter("said", lambda w: w["place"].between(F.col("place"), last))
    text = F.array_join(F.transform(inside, lambda w: w["word"]), " ")
    parts = spread.join(blocks, ["file", "block"]).select("file", "place", "words", "files", "block", text.alias("text"))
    in_order = F.array_sort(F.collect_list(F.struct("block", "text")))
    whole = parts.groupBy("file", "place", "words", "files").agg(F.array_join(F.transform(in_order, lambda p: p["text"]), " ").alias("passage"))
    return whole.select("passage", F.col("words").cast("bigint").alias("words"), F.col("files").cast("bigint").alias("files"))


def shared_passages(phrases: DataFrame, shortest: int = 12) -> DataFrame:
    """``(passage, words, files)``: every maximal passage of at least ``shortest`` words that two or more files hold.

    Repeated rows of ``phrases(file_path, line_no, phrase)`` count once.
    Passages run on across lines, and a file counts once however often it
    holds one.
    """
    texts = repeated_texts(phrases, shortest)
    names = passage_names(texts.select("file", F.explode("runs").alias("run")).select("file", "run.*"), shortest)
    ends = right_ends(names, written(possible_starts(names, shortest), "passage-starts"))
    # What goes on alike to the left in as many files is part of a longer passage.
    by_left = ends.groupBy("low", "name", "left").agg(
        F.when(F.col("left").isNull(), 1).otherwise(F.countDistinct("file")).alias("left_files"),
        F.max("files").alias("files"), F.min(F.struct("file", "place")).alias("first"),
    )
    maximal = by_left.groupBy("low", "name").agg(F.max("left_files").alias("left_files"), F.max("files").alias("files"), F.min("first").alias("first"))
    maximal = maximal.where("left_files < files").select("first.*", F.col("low").alias("words"), "files")
    return passage_texts(text_blocks(texts), maximal)
