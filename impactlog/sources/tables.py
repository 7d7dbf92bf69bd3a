"""Readers for the landed tables: the delivery manifest, raw lines and pair-watch requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.sources.text_logs import read_text_logs
from impactlog.sources.written import materialise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


PAIR_WATCH = (
    "watch_id long, p1_text string, p2_text string, drop_last boolean, "
    "requested_at timestamp, requested_by string, note string"
)


@dataclass(frozen=True)
class LogTables:
    """The three inputs of the collision-log analyses.

    ``log_files``: one row per delivered file (manifest); ``log_lines``: one row
    per raw text line of a delivery; ``pair_watch``: pairs that users asked to
    study.
    """

    log_files: DataFrame
    log_lines: DataFrame
    pair_watch: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LogTables":
        return cls(
            log_files=read_table(spark, data_dir, "log_files"),
            log_lines=read_table(spark, data_dir, "log_lines"),
            pair_watch=read_table(spark, data_dir, "pair_watch"),
        )

    @classmethod
    def from_text(cls, spark: SparkSession, path: str) -> "LogTables":
        """The same tables for plain text logs under ``path``; every file is one delivery.

        The logs are read and numbered once.  A file says nothing of its writer, so those
        columns are NULL, and there are no requests.
        """
        lines = materialise(read_text_logs(spark, path), "text-lines")
        files = lines.groupBy("path", "file_id").agg(F.count("*").alias("n_lines"))
        unknown = {"rank": "int", "segment": "int", "layout": "string", "producer": "string"}
        unknown |= {"opened_at": "timestamp", "landed_at": "timestamp"}
        return cls(
            log_files=files.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in unknown.items()]),
            log_lines=lines.drop("path"),
            pair_watch=spark.createDataFrame([], PAIR_WATCH),
        )
