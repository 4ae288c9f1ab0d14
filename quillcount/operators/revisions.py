"""Revisions of a corpus folder: the text as it stands once they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The last revision of each file, by ``revised_at``, then ``revision_id``.

    Only the keys are aggregated; the texts are joined back afterwards.
    """
    last = revisions.groupBy("file_path").agg(F.max(F.struct("revised_at", "revision_id")).alias("last"))
    return revisions.join(last.select(F.col("last.revision_id").alias("revision_id")), "revision_id", "left_semi")


def lines_of(revisions: DataFrame) -> DataFrame:
    """``(file_path, line_no, line)`` of the revisions' own text, numbered in list order; null items are no lines."""
    items = revisions.select("file_path", F.posexplode("lines").alias("at", "line")).where("line is not null")
    return items.select("file_path", (F.col("at") + 1).cast("bigint").alias("line_no"), "line")


def revised_lines(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """``(file_path, line_no, line)`` after the revisions.

    The last revision of a file replaces all its lines by its own, numbered
    in list order; null items are no lines. A revision without lines leaves
    the file without text. New files are added.
    """
    kept = lines.select("file_path", "line_no", "line").join(revisions.select("file_path").distinct(), "file_path", "left_anti")
    return kept.unionByName(lines_of(latest_revisions(revisions)))
