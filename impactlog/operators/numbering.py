"""Dense numbering of all current lines in file order, without a global window.

Per-path line counts get their offsets from ``global_index`` (a bounded,
checkpointed range partitioning of the small per-path table), and a row's
place within its own path comes from the skew-safe ordered-neighbours
operator, so neither the whole table nor one large file passes through a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.operators.ordering import global_index
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK, ordered_neighbours


def path_offsets(lines: DataFrame) -> DataFrame:
    """(path, path_offset): number of rows in all paths that sort before it."""
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    return global_index(counts, ["path"], "path_offset", weight="_n").select("path", "path_offset")


def number_lines(lines: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Adds ``seq``: 1, 2, 3, ... over all rows ordered by path, then line_no."""
    offsets = path_offsets(lines)
    placed = ordered_neighbours(lines, ["path"], ["line_no"], rows_per_task=rows_per_task)
    return placed.join(offsets, "path").select(
        (F.col("path_offset") + F.col("seq_index") + 1).cast("long").alias("seq"),
        *lines.columns,
    )
