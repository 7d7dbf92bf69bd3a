"""Intermediate tables in the shared folder, and joins that adapt to a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.session import fresh_folder

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def materialise(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back: work is done once and survives lost executors."""
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``rows`` rows; else it is joined by shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
