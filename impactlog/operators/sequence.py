"""Ordered neighbours within groups, without putting a hot group into one task.

Gaps, runs and positions need each row's predecessor and successor inside its
group (an ordered pair, or a file).  A plain window partitioned by the group
sends every row of a group to one task, and in collision logs one pair or one
file can hold a large share of all rows.

The rows are written to the shared folder once.  Groups of up to
``rows_per_task`` rows then take the plain window.  The rows of larger groups
are range-partitioned on the group and its whole order, ties included, so a
burst or many rows of one time spread over as many pieces as anything else.
Windows run per piece, and a table with one row per piece supplies what lies
beyond its edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlog.sources.written import materialise, small_side

DEFAULT_ROWS_PER_TASK = 1 << 20


def ordered_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    running: Column | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Adds each row's place in its group and its neighbours' values.

    ``order`` must be a total order within a group.  Adds ``seq_index``
    (0-based position in the group), ``is_last``, ``group_size`` and ``prev_<c>`` /
    ``next_<c>`` for every column ``c`` of ``carry`` (NULL at the group's
    ends).  ``running`` is a whole-number expression, which may use these columns;
    ``running_sum`` is its sum over the group up to and including the row.
    Group keys must not be NULL.
    """
    if rows_per_task < 1:
        raise ValueError("rows_per_task must be positive")
    keys, order, carry = list(keys), list(order), list(carry)
    rows = materialise(df, "ordered-rows")
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_total"))
    large = materialise(sizes.where(F.col("_total") > rows_per_task), "large-groups")
    n_large = large.agg(F.sum("_total")).first()[0]
    if not n_large:
        return _whole_groups(rows, keys, order, carry, running)
    large = small_side(large)
    calm = _whole_groups(rows.join(large, keys, "left_anti"), keys, order, carry, running)
    # Written, so that a row's piece stays the same whenever the table is read.
    pieces = materialise(ordered_pieces(rows.join(large, keys), [*keys, *order], rows_per_task), "group-pieces")
    split = _split_groups(pieces, keys, order, carry, running)
    return calm.unionByName(split.select(calm.columns))


def ordered_pieces(rows: DataFrame, order: list[str], size: int) -> DataFrame:
    """Adds ``_piece``, which never decreases along ``order`` and is shared by ``size`` rows at most."""
    # Ids rise along a partition in steps of one, and from one partition to the next.
    place = F.monotonically_increasing_id()
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_piece", place)
    return ranged.withColumn("_piece", F.col("_piece") - F.col("_piece") % size)


def _neighbours(rows: DataFrame, groups: list[str], order: list[str], carry: list[str]) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return rows.select(
        "*",
        (F.row_number().over(w) - 1).cast("long").alias("seq_index"),
        F.lead(F.lit(True)).over(w).isNull().alias("is_last"),
        F.count("*").over(Window.partitionBy(*groups)).alias("group_size"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in carry],
    )


def _sum_so_far(value: Column, groups: list[str], order: list[str]) -> Column:
    w = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def _whole_groups(
    rows: DataFrame, keys: list[str], order: list[str], carry: list[str], running: Column | None
) -> DataFrame:
    placed = _neighbours(rows, keys, order, carry)
    return placed if running is None else placed.withColumn("running_sum", _sum_so_far(running, keys, order))


def _split_groups(
    pieces: DataFrame, keys: list[str], order: list[str], carry: list[str], running: Column | None
) -> DataFrame:
    """As ``_whole_groups``, for groups cut into ordered pieces numbered by ``_piece``."""
    piece = [*keys, "_piece"]
    by_piece = Window.partitionBy(*keys).orderBy("_piece")
    earlier = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    edge = F.struct(*order, *[F.col(c).alias(f"_{c}") for c in carry])
    edges = (
        pieces.groupBy(*piece)
        .agg(F.count("*").alias("_n"), F.min(edge).alias("_first"), F.max(edge).alias("_last"))
        .select(
            *piece,
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
            F.lag("_last").over(by_piece).alias("_left"),
            F.lead("_first").over(by_piece).alias("_right"),
        )
    )
    opens, closes = F.col("seq_index") == 0, F.col("is_last")
    placed = (
        _neighbours(pieces, piece, order, carry)
        .join(small_side(materialise(edges, "piece-edges")), piece)
        .withColumns(
            {
                "seq_index": F.col("_before") + F.col("seq_index"),
                "is_last": closes & F.col("_right").isNull(),
                "group_size": F.col("_total"),
                **{f"prev_{c}": F.when(opens, F.col(f"_left._{c}")).otherwise(F.col(f"prev_{c}")) for c in carry},
                **{f"next_{c}": F.when(closes, F.col(f"_right._{c}")).otherwise(F.col(f"next_{c}")) for c in carry},
            }
        )
    )
    if running is None:
        return placed
    stepped = materialise(placed.withColumn("_step", running), "piece-steps")
    sums = stepped.groupBy(*piece).agg(F.sum("_step").alias("_sum"))
    sums = sums.select(*piece, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"))
    so_far = _sum_so_far(F.col("_step"), piece, order)
    return stepped.join(small_side(materialise(sums, "piece-sums")), piece).withColumn(
        "running_sum", F.col("_sum_before") + so_far
    )
