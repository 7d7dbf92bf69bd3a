"""Typed events and the views every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.functions.geometry import centre_distance, is_overlap
from impactlog.functions.parse import EVENT_FIELDS, is_valid_event, number_from_trimmed, token_at, tokens

PAIR = ["p1", "p2"]
# Within a pair, events are ordered by time, ties in file order.
EVENT_ORDER = ["time", "path", "line_no"]


def parse_events(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Typed fields of event lines: keeps every input column but ``line``'s tokens.

    One row per input line, blank and damaged lines included; unreadable or
    missing tokens are NULL.  ``fields`` limits parsing to some of the 17
    fields (Catalyst prunes unused ones anyway).
    """
    fields = fields or EVENT_FIELDS
    # Each step is its own projection so the split and every trimmed token are
    # computed once per line (Catalyst keeps projections apart when merging
    # them would repeat non-trivial expressions).
    split = lines.withColumn("_tok", tokens("line"))
    trimmed = split.select(*lines.columns, *[token_at(F.col("_tok"), f).alias(f"_t_{f}") for f in fields])
    return trimmed.select(*lines.columns, *[number_from_trimmed(F.col(f"_t_{f}")).alias(f) for f in fields])


def core_events(lines: DataFrame) -> DataFrame:
    """(path, line_no, p1, p2, time) of every event line, unvalidated."""
    return parse_events(lines, ["p1", "p2", "time"]).select("path", "line_no", "p1", "p2", "time")


def valid_events(events: DataFrame) -> DataFrame:
    """Events with both ids and a finite time."""
    return events.where(is_valid_event())


def with_overlap(events: DataFrame) -> DataFrame:
    """Adds ``is_overlap``: strict overlap of the two spheres, NULL if geometry is missing."""
    return events.withColumn("is_overlap", is_overlap())


def overlap_flags(events: DataFrame) -> DataFrame:
    """(path, line_no, distance, is_overlap) for every event line."""
    return events.select(
        "path", "line_no", centre_distance().alias("distance"), is_overlap().alias("is_overlap")
    )


def particle_hits(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per participant of each event: (particle, time).

    A self-pair gives two rows.  Built with one ``explode`` over the same scan
    rather than a union of two scans.
    """
    extra = extra or []
    return events.select(F.explode(F.array("p1", "p2")).alias("particle"), "time", *extra)
