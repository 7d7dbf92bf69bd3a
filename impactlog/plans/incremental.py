"""Incremental loads: merge deliveries as they land, so reruns and restarts converge.

The events store holds parsed lines and a log of merged deliveries, both as tables of
complete parts (``sources/parts.py``).  The events table is the view that keeps, per path,
only the lines of the newest delivery in the log.  Lines are written before their
deliveries are logged: a stop in between leaves lines that the view ignores, and the next
run writes and logs them again.  The log says how many lines of a delivery were merged, and
a delivery of which more have landed since is merged again, so late lines are never lost.

The gaps table is kept the same way.  A refresh recomputes the pairs whose events changed,
in deliveries not refreshed before or in those that they supersede, and writes them as a
new version; only then are the deliveries recorded as refreshed, so a stopped refresh is
done again.  The table holds, per pair, the gaps of its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.functions.parse import EVENT_FIELDS
from impactlog.operators.events import PAIR, parse_events, valid_events, with_overlap
from impactlog.operators.gaps import gaps
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK
from impactlog.session import fresh_folder
from impactlog.sources.deliveries import current_file_ids, dedupe_lines
from impactlog.sources.parts import add_part, listed_parts, read_parts
from impactlog.sources.tables import LogTables
from impactlog.sources.written import materialise

_DELIVERIES = "file_id long, path string, opened_at timestamp, n_lines long"
_LINES = "path string, file_id long, line_no long, " + ", ".join(f"{f} double" for f in EVENT_FIELDS)
_GAPS = "p1 double, p2 double, event_index long, delta_t double, version long"


def landing_batches(log_files: DataFrame, batches: int) -> list[DataFrame]:
    """The deliveries cut into ``batches`` by landing time; those that never landed come last."""
    landed = log_files.withColumn("_at", F.unix_micros(F.col("landed_at").cast("timestamp")))
    cuts = [i / batches for i in range(1, batches)]
    bounds = landed.approxQuantile("_at", cuts, 0.01) if cuts else []
    number = F.coalesce(sum((F.col("_at") > b).cast("int") for b in bounds) if bounds else F.lit(0), F.lit(batches - 1))
    landed = landed.withColumn("_batch", number)
    return [landed.where(F.col("_batch") == i).drop("_at", "_batch") for i in range(batches)]


def merged_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """(file_id, path, opened_at, n_lines) of every delivery merged into the store; headers do not count."""
    entries = read_parts(spark, f"{store}/deliveries", _DELIVERIES)
    return entries.groupBy("file_id", "path", "opened_at").agg(F.max("n_lines").alias("n_lines"))


def events_view(spark: SparkSession, store: str) -> DataFrame:
    """The events table: each path's newest merged delivery, once per line_no, parsed."""
    current = current_file_ids(merged_deliveries(spark, store))
    return (
        read_parts(spark, f"{store}/lines", _LINES)
        .join(current, ["path", "file_id"], "left_semi")
        .dropDuplicates(["file_id", "line_no"])
        .select("path", "line_no", "file_id", *EVENT_FIELDS)
    )


def merge_deliveries(spark: SparkSession, store: str, deliveries: DataFrame, log_lines: DataFrame) -> None:
    """Merge those of ``deliveries`` that the store lacks, or of which it lacks lines, in one pass over the lines."""
    merged = merged_deliveries(spark, store).select("file_id", F.col("n_lines").alias("n_merged"))
    landed = log_lines.where("line_no > 1").groupBy("file_id").agg(F.countDistinct("line_no").alias("n_landed"))
    new = (
        deliveries.select("file_id", "path", F.col("opened_at").cast("timestamp").alias("opened_at"))
        .dropDuplicates(["file_id"])
        .join(merged, "file_id", "left")
        .join(landed, "file_id", "left")
        .withColumn("n_lines", F.coalesce("n_landed", F.lit(0)))
        .where("n_merged IS NULL OR n_lines > n_merged")
    )
    new = materialise(new.select("file_id", "path", "opened_at", "n_lines"), "new-deliveries")
    if new.isEmpty():
        return
    lines = dedupe_lines(log_lines.where("line_no > 1").join(new.select("file_id"), "file_id", "left_semi"))
    parsed = parse_events(lines.join(new.select("file_id", "path"), "file_id"))
    version = len(listed_parts(spark, f"{store}/deliveries"))
    add_part(parsed.select("path", "file_id", "line_no", *EVENT_FIELDS), f"{store}/lines", version)
    add_part(new, f"{store}/deliveries", version)


def incremental_event_load(spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3) -> DataFrame:
    """Merge all deliveries in landing order and return the events table."""
    store = store or fresh_folder(spark, "event-store")
    t = LogTables.load(spark, data_dir)
    for batch in landing_batches(t.log_files, batches):
        merge_deliveries(spark, store, batch, t.log_lines)
    return events_view(spark, store)


def incremental_pair_gaps(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    batches: int = 3,
) -> DataFrame:
    """Keep the all-pair gaps table current batch by batch; returns the final table."""
    store = store or fresh_folder(spark, "gap-store")
    t = LogTables.load(spark, data_dir)
    for batch in landing_batches(t.log_files, batches):
        merge_deliveries(spark, store, batch, t.log_lines)
        refresh_gaps(spark, store, rows_per_task)
    return gaps_view(spark, store)


def refresh_gaps(spark: SparkSession, store: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> None:
    """Recompute the gaps of pairs touched by merged deliveries that no refresh has covered."""
    merged = merged_deliveries(spark, store)
    done = read_parts(spark, f"{store}/refreshed", "file_id long, n_lines long")
    pending = merged.join(done, ["file_id", "n_lines"], "left_anti")
    if pending.isEmpty():
        return
    # Earlier deliveries of the same paths count too: their pairs may lose events.
    files = merged.join(pending.select("path").distinct(), "path", "left_semi").select("file_id")
    lines = read_parts(spark, f"{store}/lines", _LINES)
    touched = valid_events(lines.join(files, "file_id", "left_semi")).select(*PAIR).distinct()
    events = valid_events(events_view(spark, store)).join(touched, PAIR, "left_semi")
    fresh = gaps(with_overlap(events), rows_per_task).select(*PAIR, F.col("event_index").cast("long"), "delta_t")
    # A row without index marks a touched pair, so that a pair that lost all its gaps loses them here.
    marks = touched.select(*PAIR, F.lit(None).cast("long").alias("event_index"), F.lit(None).cast("double").alias("delta_t"))
    version = len(listed_parts(spark, f"{store}/gaps"))
    add_part(fresh.unionByName(marks).withColumn("version", F.lit(version).cast("long")), f"{store}/gaps", version)
    add_part(pending.select("file_id", "n_lines"), f"{store}/refreshed", version)


def gaps_view(spark: SparkSession, store: str) -> DataFrame:
    """Per pair, the gaps written by the latest refresh that touched it."""
    versions = read_parts(spark, f"{store}/gaps", _GAPS)
    latest = versions.where("event_index is null").groupBy(*PAIR).agg(F.max("version").alias("version"))
    return (
        versions.where("event_index is not null")
        .join(latest, [*PAIR, "version"], "left_semi")
        .select(*PAIR, "event_index", "delta_t")
    )
