"""End-to-end jobs that persist tables: ingest, CSV export and the exploratory report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from impactlog.functions.parse import EVENT_FIELDS
from impactlog.operators import gaps as G, pairs as P, particles as Q, timeline
from impactlog.operators.events import particle_hits, valid_events, with_overlap
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK
from impactlog.plans.jobs import DEFAULT_PAIR, numbered_events
from impactlog.session import fresh_folder

CSV_SCHEMA = StructType(
    [StructField("row_index", LongType())] + [StructField(f, DoubleType()) for f in EVENT_FIELDS]
)


def ingest_collision_logs(
    spark: SparkSession, data_dir: str, out: str | None = None, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Writes the typed, numbered events table (Parquet) and returns it read back.

    One row per event line of each path's current delivery; ``seq`` numbers
    rows by path, then line_no.  The table is a pure function of the inputs,
    so a rerun writes the same rows.
    """
    out = out or fresh_folder(spark, "events")
    numbered_events(spark, data_dir, rows_per_task).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def write_events_csv(events: DataFrame, out: str, overwrite: bool = False) -> None:
    """Writes numbered events as a folder of CSV parts with a header row.

    Columns: a 0-based ``row_index`` and the 17 fields; NULL is an empty
    field.  Parts and the rows in them are in file order.  Fails when ``out``
    exists unless ``overwrite`` is asked.  The executors write the parts;
    nothing passes through the driver.
    """
    rows = events.select((F.col("seq") - 1).alias("row_index"), *EVENT_FIELDS).orderBy("row_index")
    rows.write.mode("overwrite" if overwrite else "errorifexists").option("header", True).csv(out)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported CSV folder back with its typed schema."""
    return spark.read.schema(CSV_SCHEMA).option("header", True).csv(path)


def export_events_csv(
    spark: SparkSession, data_dir: str, out: str | None = None, overwrite: bool = False,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Converts the raw logs to a CSV folder and returns the written rows read back."""
    out = out or fresh_folder(spark, "csv")
    write_events_csv(numbered_events(spark, data_dir, rows_per_task), out, overwrite)
    return read_events_csv(spark, out)


def collision_report(
    spark: SparkSession, data_dir: str, out: str | None = None, pair: tuple[float, float] = DEFAULT_PAIR,
    k: int = 20, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The exploratory report: returns the k busiest pairs with their spans.

    The raw logs are ingested once into an events table; the tables behind
    the report's figures are computed from it and written beside it:
    ``cumulative_events``, ``time_histogram`` (5000 right-closed bins),
    ``count_histogram`` (width 30), ``unique_particles`` and ``pair_gap_series``
    for ``pair``.
    """
    out = out or fresh_folder(spark, "report")
    ev = ingest_collision_logs(spark, data_dir, f"{out}/events", rows_per_task)
    valid = with_overlap(valid_events(ev))
    hits = particle_hits(valid)
    figures = {
        "cumulative_events": timeline.cumulative_event_curve(ev),
        "time_histogram": timeline.time_histogram(valid),
        "count_histogram": Q.count_histogram(Q.particle_counts(hits)),
        "unique_particles": Q.unique_particle_curve(hits),
        "pair_gap_series": G.split_by_overlap(G.gaps(P.filter_pair(valid, *pair), rows_per_task)),
    }
    for name, df in figures.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return P.top_pairs(valid, k)
