"""Shared first steps of every job: current lines, typed events, valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impactlog.operators.events import parse_events, valid_events, with_overlap
from impactlog.functions.parse import EVENT_FIELDS
from impactlog.sources.deliveries import current_file_ids
from impactlog.sources.tables import LogTables


def tables(spark: SparkSession, source: str | LogTables) -> LogTables:
    """The tables in a folder, or ``source`` itself if it is tables already (text logs, say)."""
    return source if isinstance(source, LogTables) else LogTables.load(spark, source)


def events(t: LogTables, fields: list[str] | None = None, with_line: bool = False, once: bool = True) -> DataFrame:
    """Typed event lines of the current deliveries (line 1 skipped), unvalidated.

    Lines are parsed where they are read, and the loader's repeated rows collapse on the
    parsed numbers, so that the raw text is not shuffled unless ``with_line`` keeps it.
    With ``once`` off they stay, and nothing is shuffled: for analyses that copies do not change.
    """
    current = t.log_lines.where("line_no > 1").join(current_file_ids(t.log_files), "file_id")
    kept = ["path", "file_id", "line_no", *["line"] * with_line, *(fields or EVENT_FIELDS)]
    parsed = parse_events(current.select("path", "file_id", "line_no", "line"), fields).select(*kept)
    return parsed.distinct() if once else parsed


def valid(t: LogTables, overlap: bool = False) -> DataFrame:
    """Valid events; with ``overlap``, geometry is parsed and ``is_overlap`` added."""
    if overlap:
        return with_overlap(valid_events(events(t)))
    return valid_events(events(t, ["p1", "p2", "time"]))
