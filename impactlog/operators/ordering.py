"""A dense 0-based index over a total order, computed without a global window.

The table is range-partitioned on the order and checkpointed to the shared
checkpoint folder, which fixes each row's partition.  Each partition numbers
its own rows; a running sum over the per-partition counts (one row per
partition, so tiny and bounded) gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlog.session import shared_root


def global_index(df: DataFrame, order: Sequence[str], name: str, weight: str | None = None) -> DataFrame:
    """Adds ``name``: the row's 0-based place in ``order`` (a total order).

    With ``weight``, the sum of that column over all earlier rows instead.
    """
    shared_root(df.sparkSession)
    order = list(order)
    w_col = F.col(weight) if weight else F.lit(1)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    blk = ranged.withColumn("_blk", F.spark_partition_id()).withColumn("_w", w_col.cast("long"))
    inside = blk.withColumn(
        "_before",
        F.coalesce(
            F.sum("_w").over(
                Window.partitionBy("_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    blocks = blk.groupBy("_blk").agg(F.sum("_w").alias("_bw")).select(
        "_blk",
        F.coalesce(
            F.sum("_bw").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_boff"),
    )
    return inside.join(F.broadcast(blocks), "_blk").select(
        *df.columns, (F.col("_boff") + F.col("_before")).cast("long").alias(name)
    )
