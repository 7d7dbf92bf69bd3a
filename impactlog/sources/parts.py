"""Append-only tables made of parts, each either complete and listed or invisible.

A part is written to a folder of its own and then listed in the table's log with a
version.  A writer that is stopped half-way leaves a folder that no log entry names; the
next attempt writes a new one.  Readers see listed parts only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "part string, version long"


def add_part(rows: DataFrame, table: str, version: int) -> None:
    """Write ``rows`` as one part of the table in folder ``table``."""
    part = uuid.uuid4().hex
    rows.write.parquet(f"{table}/parts/{part}")
    entry = rows.sparkSession.range(1).select(F.lit(part).alias("part"), F.lit(version).cast("long").alias("version"))
    entry.write.mode("append").parquet(f"{table}/log")


def listed_parts(spark: SparkSession, table: str) -> list[tuple[str, int]]:
    """(part, version) of every complete part, one entry per write; none for a table not begun."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r.part, r.version) for r in log.collect())


def read_parts(spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
    """All rows of the listed parts; an empty table of that schema if there are none."""
    parts = listed_parts(spark, table)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/parts/{part}" for part, _ in parts])
