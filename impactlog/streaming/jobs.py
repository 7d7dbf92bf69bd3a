"""Structured Streaming jobs that keep tables current while log lines land.

Lines are read as a file stream from the landing folder.  What is stored is kept per
delivery: which delivery of a path is current is decided when the table is read, from the
manifest as it is then.  So a redelivery retracts the lines it supersedes, and lines that
land before their manifest row count as soon as it is there.

Aggregates run in update mode, their state held in the checkpoint; each micro-batch adds
only the keys it changed as a complete part (``sources/parts.py``), and the table read back
takes each key's latest version.  A restart from the checkpoint resumes without counting
anything twice, and a batch stopped half-way is written anew.  The loader's repeated rows
are dropped by a stateful de-duplication on (file_id, line_no), which holds one key per
landed line: for large inputs use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).  Row outputs (events, quarantine) use the
exactly-once Parquet file sink and are de-duplicated when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.functions.geometry import is_overlap
from impactlog.functions.parse import EVENT_FIELDS, is_valid_event
from impactlog.operators.events import parse_events
from impactlog.operators.gaps import join_episodes
from impactlog.operators.quality import bad_lines
from impactlog.session import fresh_folder
from impactlog.sources.deliveries import current_file_ids
from impactlog.sources.parts import add_part, read_parts
from impactlog.sources.tables import read_table
from impactlog.streaming.episodes import episode_parts


def table_stream(spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files or folders ``<name>*.parquet`` of a landing folder as a stream, with the schema of ``<name>.parquet``."""
    schema = read_table(spark, landing_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{name}*.parquet")


def event_line_stream(lines: DataFrame) -> DataFrame:
    """Event lines (line 1 skipped) of all deliveries as a stream."""
    return lines.where(F.col("line_no") > 1).select("file_id", "line_no", "line")


def run_update(result: DataFrame, keys: list[str], out: str, checkpoint: str) -> DataFrame:
    """Runs a streaming aggregate over all available input and returns its current table.

    The output written grows with the changes, not with the table.  The table read back
    holds, per key, the row of the latest batch: one partial aggregate over the versions.
    """
    versioned = result.withColumn("_batch", F.lit(0).cast("long"))

    def write(batch: DataFrame, batch_id: int) -> None:
        add_part(batch.withColumn("_batch", F.lit(batch_id).cast("long")), out, batch_id)

    q = (
        result.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    values = [c for c in result.columns if c not in keys]
    versions = read_parts(result.sparkSession, out, versioned.schema)
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_append(rows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Appends a row stream to a Parquet table with the exactly-once file sink and reads it back."""
    q = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return rows.sparkSession.read.parquet(out)


def _events(spark, data_dir, fields, max_files_per_trigger):
    return parse_events(event_line_stream(table_stream(spark, data_dir, "log_lines", max_files_per_trigger)), fields)


def _valid_once(spark, data_dir, max_files_per_trigger, fields=("p1", "p2", "time")):
    """Valid events of all deliveries as a stream, the loader's repeats dropped."""
    events = _events(spark, data_dir, list(fields), max_files_per_trigger)
    return events.dropDuplicates(["file_id", "line_no"]).where(is_valid_event())


def _current(rows, data_dir):
    """Those of ``rows`` that belong to a current delivery by today's manifest, with their path."""
    return rows.join(current_file_ids(read_table(rows.sparkSession, data_dir, "log_files")), "file_id")


def _folders(spark, name, out, checkpoint):
    base = fresh_folder(spark, name) if out is None or checkpoint is None else None
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


def streaming_pair_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(p1, p2, n_events, first_time, last_time) kept current as lines stream in."""
    out, checkpoint = _folders(spark, "stream-pair-counts", out, checkpoint)
    ev = _valid_once(spark, data_dir, max_files_per_trigger)
    agg = ev.groupBy("file_id", "p1", "p2").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return _current(run_update(agg, ["file_id", "p1", "p2"], out, checkpoint), data_dir).groupBy("p1", "p2").agg(
        F.sum("n_events").alias("n_events"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def streaming_time_bins(spark: SparkSession, data_dir: str, width: float = 1.0, out: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(bin_start, n_events) in fixed left-closed bins of simulated time."""
    out, checkpoint = _folders(spark, "stream-time-bins", out, checkpoint)
    ev = _valid_once(spark, data_dir, max_files_per_trigger)
    start = (F.floor(F.col("time") / F.lit(width)) * F.lit(width)).cast("double")
    agg = ev.groupBy("file_id", start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_events"))
    bins = _current(run_update(agg, ["file_id", "bin_start"], out, checkpoint), data_dir)
    return bins.groupBy("bin_start").agg(F.sum("n_events").alias("n_events"))


def streaming_first_seen(spark: SparkSession, data_dir: str, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(particle, first_time, n_hits) as the unique-particle curve grows."""
    out, checkpoint = _folders(spark, "stream-first-seen", out, checkpoint)
    ev = _valid_once(spark, data_dir, max_files_per_trigger)
    hits = ev.select("file_id", "time", F.explode(F.array("p1", "p2")).alias("particle"))
    agg = hits.groupBy("file_id", "particle").agg(
        F.min("time").alias("first_time"), F.count(F.lit(1)).alias("n_hits")
    )
    seen = _current(run_update(agg, ["file_id", "particle"], out, checkpoint), data_dir)
    return seen.groupBy("particle").agg(F.min("first_time").alias("first_time"), F.sum("n_hits").alias("n_hits"))


def streaming_contact_episodes(spark: SparkSession, data_dir: str, quiet: float = 1.0, out: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(p1, p2, episode_index, start_time, end_time, n_events, n_overlapping) kept current as lines stream in.

    Events are summed up per delivery, pair and short stretch of time.  When read, the stretches of the
    current deliveries are added up and joined to episodes.
    """
    out, checkpoint = _folders(spark, "stream-episodes", out, checkpoint)
    fields = ["p1", "p2", "time", *[f"p{n}{c}" for n in (1, 2) for c in "xyzr"]]
    events = _events(spark, data_dir, fields, max_files_per_trigger).where(is_valid_event())
    # Only what is needed is kept for the search for repeats.
    overlapping = F.coalesce(is_overlap(), F.lit(False)).cast("int").alias("overlapping")
    once = events.select("file_id", "line_no", "p1", "p2", "time", overlapping).dropDuplicates(["file_id", "line_no"])
    keys = ["file_id", "p1", "p2"]
    found = _current(run_update(episode_parts(once, keys, quiet), [*keys, "stretch"], out, checkpoint), data_dir)
    parts = found.groupBy("p1", "p2", "stretch").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_overlapping").alias("n_overlapping"),
    )
    return join_episodes(parts.drop("stretch"), quiet)


def streaming_quarantine(spark: SparkSession, data_dir: str, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, line_no, line, reason) of unusable event lines, appended as they stream in."""
    out, checkpoint = _folders(spark, "stream-quarantine", out, checkpoint)
    ev = _events(spark, data_dir, ["p1", "p2", "time"], max_files_per_trigger)
    rejects = run_append(bad_lines(ev, ["file_id"]), out, checkpoint).dropDuplicates(["file_id", "line_no"])
    return _current(rejects, data_dir).select("path", "line_no", "line", "reason")


def streaming_event_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, line_no, file_id, 17 fields) of every event line of the newest deliveries."""
    out, checkpoint = _folders(spark, "stream-events", out, checkpoint)
    ev = _events(spark, data_dir, None, max_files_per_trigger).select("line_no", "file_id", *EVENT_FIELDS)
    stored = run_append(ev, out, checkpoint).dropDuplicates(["file_id", "line_no"])
    return _current(stored, data_dir).select("path", "line_no", "file_id", *EVENT_FIELDS)


def streaming_landing_monitor(spark: SparkSession, data_dir: str, out: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(hour, n_files, n_lines, n_redeliveries) per UTC hour of landing, every delivery counted.

    The manifest streams in; line counts per delivery and each path's first
    opening come from static lookups.  State is one row per hour, so rows
    that land days late still update their hour.
    """
    out, checkpoint = _folders(spark, "stream-landing", out, checkpoint)
    files = table_stream(spark, data_dir, "log_files", max_files_per_trigger)
    lines = read_table(spark, data_dir, "log_lines")
    per_file = lines.where(F.col("line_no") > 1).groupBy("file_id").agg(
        F.countDistinct("line_no").alias("_lines")
    )
    first_open = read_table(spark, data_dir, "log_files").groupBy("path").agg(F.min("opened_at").alias("_first"))
    hour_us = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("landed_at") / hour_us) * hour_us)
    agg = (
        files.where(F.col("landed_at").isNotNull())
        .join(per_file, "file_id", "left")
        .join(first_open, "path", "left")
        .groupBy(hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.count(F.when(F.col("opened_at") > F.col("_first"), 1)).alias("n_redeliveries"),
        )
    )
    return run_update(agg, ["hour"], out, checkpoint)
