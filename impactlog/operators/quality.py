"""Data-quality checks on deliveries and lines: what arrived, what is damaged, what is odd."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.functions.parse import EVENT_FIELDS, is_blank, is_finite, is_valid_event, token_count
from impactlog.operators.events import parse_events
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK, ordered_neighbours

_WHITE = " \t\r\n\x0b\x0c"


def detect_layout(lines: DataFrame) -> DataFrame:
    """(path, max_tokens, is_wide) from the token counts of event lines (wide: more than 5)."""
    return (
        lines.groupBy("path")
        .agg(F.max(token_count("line")).alias("max_tokens"))
        .withColumn("is_wide", F.col("max_tokens") > 5)
    )


def loader_duplicate_rows(log_lines: DataFrame) -> DataFrame:
    """(file_id, line_no, n_rows, n_texts) for positions the loader landed more than once."""
    return (
        log_lines.groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("line").alias("n_texts"))
        .where(F.col("n_rows") > 1)
    )


def late_deliveries(log_files: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """(file_id, path, delay_hours, reason): landing missing, or later than ``limit_hours``."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("opened_at")) / F.lit(3.6e9)
    late = F.unix_micros("landed_at") > F.unix_micros("opened_at") + F.lit(int(limit_hours * 3.6e9))
    return log_files.select(
        "file_id",
        "path",
        F.when(F.col("landed_at").isNotNull(), delay).alias("delay_hours"),
        F.when(F.col("landed_at").isNull(), F.lit("missing")).when(late, F.lit("late")).alias("reason"),
    ).where(F.col("reason").isNotNull())


def rank_segment_coverage(log_files: DataFrame) -> DataFrame:
    """(rank, n_segments, max_segment, missing): segment numbers 0..max with no delivery."""
    return (
        log_files.groupBy("rank")
        .agg(F.countDistinct("segment").alias("n_segments"), F.max("segment").alias("max_segment"))
        .withColumn("missing", (F.col("max_segment") + 1 - F.col("n_segments")).cast("long"))
    )


def bad_lines(events: DataFrame, source: Sequence[str] = ("path",)) -> DataFrame:
    """(*source, line_no, line, reason) of event lines that are not valid events.

    reason: 'blank' for white space only, else 'bad_id' when an id is
    missing, else 'bad_time'.
    """
    valid = F.col("p1").isNotNull() & F.col("p2").isNotNull() & is_finite("time")
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.col("p1").isNull() | F.col("p2").isNull(), F.lit("bad_id"))
        .otherwise(F.lit("bad_time"))
    )
    return events.where(~valid).select(*source, "line_no", "line", reason.alias("reason"))


def out_of_order_events(valid: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Valid events earlier than the previous valid event of the same file, in line order."""
    seq = ordered_neighbours(
        valid.select("path", "line_no", "time"), ["path"], ["line_no"],
        carry=["time"], rows_per_task=rows_per_task,
    )
    return seq.where(F.col("time") < F.col("prev_time")).select(
        "path", "line_no", "time", F.col("prev_time")
    )


def repeated_event_lines(lines: DataFrame) -> DataFrame:
    """Lines (line_no >= 3) equal to the line just before them and not blank.

    An equi-join on (path, line_no - 1): both sides are hashed on the
    position, so one large file spreads over all tasks.
    """
    cur = lines.where(F.col("line_no") >= 3).select("path", "line_no", "line")
    before = lines.where(F.col("line_no") >= 2).select(
        "path", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev")
    )
    return (
        cur.join(before, ["path", "line_no"])
        .where((F.col("line") == F.col("_prev")) & ~is_blank("line"))
        .select("path", "line_no", "line")
    )


def radius_conflicts(valid: DataFrame) -> DataFrame:
    """(particle, n_radii, min_radius, max_radius) for particles with two or more radii."""
    sides = F.array(
        F.struct(F.col("p1").alias("particle"), F.col("p1r").alias("r")),
        F.struct(F.col("p2").alias("particle"), F.col("p2r").alias("r")),
    )
    radii = valid.select(F.explode(sides).alias("s")).select("s.particle", "s.r").where(
        F.col("r").isNotNull() & ~F.isnan("r")
    )
    return (
        radii.groupBy("particle")
        .agg(F.countDistinct("r").alias("n_radii"), F.min("r").alias("min_radius"), F.max("r").alias("max_radius"))
        .where(F.col("n_radii") >= 2)
    )


def redelivery_changes(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """For paths delivered twice or more: how the newest delivery differs from the first.

    Lines of the two deliveries meet in one aggregate keyed by (path, line_no),
    not in a join keyed by path, so a long file is spread over tasks.
    """
    ends = log_files.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(F.struct("opened_at", "file_id")).alias("_first"),
        F.max(F.struct("opened_at", "file_id")).alias("_last"),
    ).where(F.col("n_deliveries") >= 2).select(
        "path", "n_deliveries",
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_last.file_id").alias("last_file_id"),
    )
    roles = ends.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.col("first_file_id").alias("file_id"), F.lit(True).alias("is_first")),
                F.struct(F.col("last_file_id").alias("file_id"), F.lit(False).alias("is_first")),
            )
        ).alias("r"),
    ).select("path", "r.file_id", "r.is_first")
    lines = log_lines.join(roles, "file_id").select("path", "line_no", "line", "is_first")
    per_line = lines.groupBy("path", "line_no").agg(
        F.max(F.when(F.col("is_first"), F.col("line"))).alias("_a"),
        F.max(F.when(~F.col("is_first"), F.col("line"))).alias("_b"),
        F.max(F.col("is_first").cast("int")).alias("_in_a"),
        F.max((~F.col("is_first")).cast("int")).alias("_in_b"),
    )
    per_path = per_line.groupBy("path").agg(
        F.sum("_in_a").alias("first_lines"),
        F.sum("_in_b").alias("last_lines"),
        F.count(F.when((F.col("_in_b") == 1) & (F.col("_in_a") == 0), 1)).alias("n_added"),
        F.count(F.when((F.col("_in_a") == 1) & (F.col("_in_b") == 0), 1)).alias("n_removed"),
        F.count(F.when((F.col("_in_a") == 1) & (F.col("_in_b") == 1) & (F.col("_a") != F.col("_b")), 1)).alias("n_changed"),
    )
    cols = ["first_lines", "last_lines", "n_added", "n_removed", "n_changed"]
    return ends.join(per_path, "path", "left").select(
        "path", "n_deliveries", "first_file_id", "last_file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
    )


def manifest_reconciliation(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Every delivery's claimed line count and layout against the lines that arrived."""
    per_file = log_lines.groupBy("file_id").agg(
        F.countDistinct("line_no").alias("actual_lines"),
        F.max(F.when(F.col("line_no") > 1, token_count("line"))).alias("max_tokens"),
    )
    declared = F.lower(F.btrim("layout", F.lit(_WHITE)))
    detected = F.when(F.col("max_tokens") > 5, F.lit("wide")).when(F.col("max_tokens").isNotNull(), F.lit("narrow"))
    out = log_files.join(per_file, "file_id", "left").select(
        "file_id",
        "path",
        F.col("n_lines").alias("claimed_lines"),
        F.coalesce(F.col("actual_lines"), F.lit(0)).cast("long").alias("actual_lines"),
        declared.alias("declared_layout"),
        F.col("max_tokens").cast("long").alias("max_tokens"),
        detected.alias("detected_layout"),
    )
    ok = F.coalesce(
        (F.col("claimed_lines") == F.col("actual_lines"))
        & (F.col("declared_layout") == F.col("detected_layout")),
        F.lit(False),
    )
    return out.withColumn("ok", ok)


def file_stats(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per current path: n_lines (after line 1), n_valid, min/max valid time, with its manifest fields."""
    valid = F.col("p1").isNotNull() & F.col("p2").isNotNull() & is_finite("time")
    per = events.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.min(F.when(valid, F.col("time"))).alias("min_time"),
        F.max(F.when(valid, F.col("time"))).alias("max_time"),
    )
    return deliveries.join(per, "path", "left").select(
        "path", "rank", "segment", "producer",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        "min_time", "max_time",
    )


def events_by_producer(stats: DataFrame) -> DataFrame:
    """(producer, n_files, n_lines, n_valid, n_invalid) over current deliveries."""
    return stats.groupBy("producer").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_valid").cast("long").alias("n_valid"),
    ).withColumn("n_invalid", F.col("n_lines") - F.col("n_valid"))


def recover_damaged_lines(lines: DataFrame) -> DataFrame:
    """Event lines whose separators are damaged, read as they were meant: (path, line_no, problem, 17 fields).

    Any run of spaces, tabs and non-breaking spaces separates fields here.  A line counts if that makes
    it a valid event and the strict reading either rejects it (problem 'rejected') or differs in any
    field ('misread').  ``lines`` holds (path, line_no, line) without headers.
    """
    # Only these lines read differently; the others are not parsed.
    tidy = F.regexp_replace("line", r"[ \t\x{A0}]+", " ")
    odd = lines.select("path", "line_no", "line").where(tidy != F.col("line"))
    strict = parse_events(odd).withColumn("usable", is_valid_event())
    before = [F.struct("usable", *EVENT_FIELDS).alias("strict"), "path", "line_no", tidy.alias("line")]
    meant = parse_events(strict.select(*before)).where(is_valid_event())
    differs = ~F.struct(*EVENT_FIELDS).eqNullSafe(F.struct(*[f"strict.{f}" for f in EVENT_FIELDS]))
    problem = F.when(~F.col("strict.usable"), "rejected").when(differs, "misread").alias("problem")
    return meant.select("path", "line_no", problem, *EVENT_FIELDS).where("problem IS NOT NULL")
