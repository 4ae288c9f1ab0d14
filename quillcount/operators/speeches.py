"""Speech markup: which speaker each play line belongs to.

A line ``<NAME>\\t<NN%>`` opens a speech by NAME and any line starting with
``</`` closes the open speech. A line belongs to the speaker of the latest
opening before it, unless a closing came in between.

Events are structs led by their line number, so "latest event before this
line" is the running maximum of events along the file, computed by
``max_before`` without ever putting a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcount.functions.text import is_kept_line, trim_phrase
from quillcount.operators.running import BUCKET_WIDTH, max_before

# A speech opening: '<' NAME '>' TAB '<' digits '%>'; NAME has no '<', '>', tab or '/'.
SPEECH_OPEN_PATTERN = r"\A<([^<>\t/]+)>\t<[0-9]+%>\z"
SPEECH_CLOSE_PREFIX = "</"


def speech_events(lines: DataFrame) -> DataFrame:
    """Lines with an ``event`` struct ``(line_no, opens, speaker)`` or null."""
    name = F.regexp_extract(F.col("line"), SPEECH_OPEN_PATTERN, 1)
    opens = name != ""
    closes = F.col("line").startswith(SPEECH_CLOSE_PREFIX)
    event = F.when(
        opens | closes,
        F.struct(
            F.col("line_no").alias("line_no"),
            opens.alias("opens"),
            F.when(opens, name).alias("speaker"),
        ),
    )
    return lines.withColumn("event", event)


def spoken(line: Column) -> Column:
    """Kept lines that are not markup once trimmed: candidates for a speaker."""
    return is_kept_line(line) & ~trim_phrase(line).startswith("<")


def speaker_lines(lines: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Speech openings and spoken lines, each with its speaker.

    ``lines`` is ``(file_path, line_no, line)``; a repeated line counts once. Returns
    ``(file_path, line_no, speaker, opening, phrase)``: ``opening`` rows are
    the speech openings, the others the spoken lines inside a speech (lines
    outside any speech are left out). Only event and spoken lines take part
    in the running maximum.
    """
    marked = speech_events(lines).where(F.col("event").isNotNull() | spoken(F.col("line")))
    with_latest = max_before(marked, ["file_path"], "line_no", "event", "latest", width, drop_copies=True)
    opening = F.coalesce(F.col("event.opens"), F.lit(False))
    attributed = F.col("event").isNull() & F.col("latest").isNotNull() & F.col("latest.opens")
    return with_latest.where(opening | attributed).select(
        "file_path",
        "line_no",
        F.when(opening, F.col("event.speaker")).otherwise(F.col("latest.speaker")).alias("speaker"),
        opening.alias("opening"),
        trim_phrase(F.col("line")).alias("phrase"),
    )
