"""Choosing the delivery of each log path that analyses read, and its lines.

A restarted writer delivers the same path again under a new ``file_id``; the
delivery opened last (ties: the larger ``file_id``) supersedes the others.
The loader may also land one line twice; such copies share ``file_id`` and
``line_no`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.functions.parse import token_count


def _latest_delivery() -> F.Column:
    # Struct comparison is lexicographic: latest opened_at, then largest file_id.
    return F.max(
        F.struct(
            "opened_at", "file_id", "landed_at", "rank", "segment", "producer", "layout"
        )
    )


def current_deliveries(log_files: DataFrame) -> DataFrame:
    """One row per path: its current delivery and how many deliveries it has.

    Columns: path, file_id, opened_at, landed_at, n_deliveries, rank, segment,
    producer, layout.  A plain partial aggregate on ``path``: map-side combined,
    so a path delivered many times costs no skew.
    """
    agg = log_files.groupBy("path").agg(
        _latest_delivery().alias("d"), F.count(F.lit(1)).alias("n_deliveries")
    )
    return agg.select(
        "path",
        F.col("d.file_id").alias("file_id"),
        F.col("d.opened_at").alias("opened_at"),
        F.col("d.landed_at").alias("landed_at"),
        "n_deliveries",
        F.col("d.rank").alias("rank"),
        F.col("d.segment").alias("segment"),
        F.col("d.producer").alias("producer"),
        F.col("d.layout").alias("layout"),
    )


def current_file_ids(log_files: DataFrame) -> DataFrame:
    """(path, file_id) of each path's current delivery; reads only the three columns it needs."""
    latest = F.max(F.struct("opened_at", "file_id")).alias("d")
    return log_files.groupBy("path").agg(latest).select("path", F.col("d.file_id").alias("file_id"))


def dedupe_lines(log_lines: DataFrame) -> DataFrame:
    """Collapse the loader's repeated rows: one row per (file_id, line_no).

    Rows landed twice are exact copies, so a distinct over the three columns
    is the same as keeping one row per position; unlike keeping "the first"
    line per key it plans as a hash aggregate with a map-side partial step.
    """
    return log_lines.select("file_id", "line_no", "line").distinct()


def current_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """All lines of the current delivery of every path, once per line_no, header included.

    Columns: path, file_id, line_no, line.  The manifest side of the join is
    small (one row per path); Spark broadcasts it when its measured size allows
    and otherwise falls back to a sort-merge join whose skewed file (one writer
    may hold a tenth of all lines) adaptive execution splits.
    """
    cur = current_file_ids(log_files)
    # Superseded lines are dropped by the join before the de-duplication shuffle.
    return log_lines.join(cur, "file_id").select("path", "file_id", "line_no", "line").distinct()


def event_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Current lines without each file's header (line 1)."""
    return current_lines(log_files, log_lines).where(F.col("line_no") > 1)


def scan_log_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Raw text of every current line with its position: (path, line_no, line)."""
    return current_lines(log_files, log_lines).select("path", "line_no", "line")


def file_headers(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """The header line of each current file and its number of space-separated pieces."""
    return (
        current_lines(log_files, log_lines)
        .where(F.col("line_no") == 1)
        .select("path", F.col("line").alias("header"), token_count("line").alias("n_tokens"))
    )
