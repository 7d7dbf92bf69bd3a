"""Reports on plain text logs, each log by itself, for one log or a whole folder in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.functions.parse import EVENT_FIELDS
from impactlog.operators.events import PAIR, parse_events, valid_events
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK, ordered_neighbours
from impactlog.session import fresh_folder
from impactlog.sources.text_logs import read_text_logs
from impactlog.sources.written import materialise


def log_name() -> F.Column:
    """A folder name for a log: its file name and a hash of its whole path."""
    return F.concat_ws("-", F.element_at(F.split("path", "/"), -1), F.lower(F.hex(F.xxhash64("path"))))


def write_logs_csv(events: DataFrame, out: str) -> None:
    """Writes the 17 fields of every event line as CSV with a header, one folder ``log=<name>`` per log below ``out``.

    Parts, and the rows in them, are in file order; a long log has several.  NULL is an empty field.
    Fails if ``out`` exists.
    """
    order = ["log", "line_no"]
    rows = events.select(log_name().alias("log"), "line_no", *EVENT_FIELDS)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.drop("line_no").write.partitionBy("log").option("header", True).csv(out)


def summarise_logs(events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per log with a valid event: its size, latest time, busiest pair and smallest gap.

    Columns: path, n_events, max_time, top_p1, top_p2, top_n_events, top_span, min_gap.  The busiest
    ordered pair has most valid events (ties: the smallest ids); ``min_gap`` is the smallest time between
    two events of one pair, NULL if no pair has two.
    """
    valid = valid_events(events).select("path", *PAIR, "time", "line_no")
    pairs = valid.groupBy("path", *PAIR).agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last")
    )
    busiest = F.min(F.struct((-F.col("n")).alias("fewer"), *PAIR, (F.col("last") - F.col("first")).alias("span"))).alias("top")
    logs = pairs.groupBy("path").agg(F.sum("n").alias("n_events"), F.max("last").alias("max_time"), busiest)
    placed = ordered_neighbours(valid, ["path", *PAIR], ["time", "line_no"], carry=["time"], rows_per_task=rows_per_task)
    gaps = placed.groupBy("path").agg(F.min(F.col("next_time") - F.col("time")).alias("min_gap"))
    return logs.join(gaps, "path").select(
        "path", "n_events", "max_time", F.col("top.p1").alias("top_p1"), F.col("top.p2").alias("top_p2"),
        (-F.col("top.fewer")).alias("top_n_events"), F.col("top.span").alias("top_span"), "min_gap",
    )


def text_log_reports(
    spark: SparkSession, path: str, out: str | None = None, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Reads the log at ``path``, or all logs in that folder, writes them as CSV below ``out`` and summarises each.

    The first line of a log is a header.  ``out`` is by default a new folder below ``spark.checkpoint.dir``.
    """
    lines = read_text_logs(spark, path).where("line_no > 1")
    events = materialise(parse_events(lines).drop("line"), "text-events")
    write_logs_csv(events, out or fresh_folder(spark, "text-csv"))
    return summarise_logs(events, rows_per_task)
