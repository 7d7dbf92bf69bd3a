"""Reading collision logs straight from text files, with exact line numbers.

Spark's text source gives no line numbers.  Every file block (one input split)
is read by one task in file order and without a gap, so ``monotonically_increasing_id``
taken at the scan numbers the rows of a block; a row's line number is its distance from
the block's first row plus the line count of the file's earlier blocks.  The blocks form a
small table (one row per split, about total size / split size), so the prefix sums over
it are cheap, and the lines themselves need not be brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impactlog.sources.written import small_side


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """(path, file_id, line_no, line) of every line of the text logs under ``path``.

    ``line_no`` is 1-based within each file; ``file_id`` is a hash of the file
    path, since each text file is its own (current) delivery.  A folder is
    searched with all folders below it.  Only a line feed ends a line; the rest
    of its text, carriage returns included, stays as it is.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    offsets = small_side(blocks.select("path", "_block", offset.alias("_off")))
    return raw.join(offsets, ["path", "_block"]).select(
        "path",
        F.xxhash64("path").alias("file_id"),
        (F.col("_off") + F.col("_mono")).cast("long").alias("line_no"),
        "line",
    )
