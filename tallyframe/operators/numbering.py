"""Consecutive positions within groups, without gathering a group in one task.

A plain ``row_number()`` window sends every row of a group to one task; with a
ledger holding a third of all rows that task would hold a third of the data.
Instead the rows are range-partitioned on (group, order) so a large group
spans many partitions, every row gets a partition-local id, and each
(partition, group) slice learns its offset from a small table of slice sizes.
That table has at most (groups + partitions) rows; it is broadcast when its
checked size allows and joined by a shuffle otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

BROADCAST_ROW_LIMIT = 2_000_000


def _join_offsets(tagged: DataFrame, offsets: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` (null-safe) with the right side's keys renamed, so
    the join stays unambiguous although both sides derive from one DataFrame."""
    right = offsets.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)], "_first", "_offset")
    cond = reduce(lambda a, b: a & b, [tagged[c].eqNullSafe(right[f"_k{i}"]) for i, c in enumerate(cols)])
    return tagged.join(right, cond, "inner")


def number_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str] | None = None,
    position: str = "pos",
    partitions: int | None = None,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add ``position`` = 1, 2, ... within each group, in ``order_cols`` order
    (ascending, nulls first) or in any order when none is given.

    Rows tied on all order columns are numbered in an arbitrary order among
    themselves.  The tagged rows are checkpointed to the session's checkpoint
    folder, so the ids stay fixed even if an executor is lost and a stage
    is recomputed."""
    spark = df.sparkSession
    order_cols = list(order_cols or [])
    keys = [F.col(c).asc_nulls_first() for c in [*group_cols, *order_cols]]
    if order_cols:
        # Without an explicit count, adaptive execution may merge neighbouring
        # ranges of a small input; ranges stay contiguous either way.
        ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
        arranged = ranged.sortWithinPartitions(*keys)
    else:
        arranged = df.sortWithinPartitions(*keys)
    checkpoint_root(spark)
    tagged = arranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_rid", 33))
    slices = tagged.groupBy("_part", *group_cols).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    # Small (groups + partitions rows); checkpointed rather than cached, so a
    # long-lived session does not accumulate cached tables.
    offsets = offsets.checkpoint(eager=True)
    right_side = offsets
    if offsets.count() <= broadcast_row_limit:
        right_side = F.broadcast(offsets)
    numbered = _join_offsets(tagged, right_side, ["_part", *group_cols])
    pos = (F.col("_offset") + (F.col("_rid") - F.col("_first")) + F.lit(1)).alias(position)
    return numbered.select(*df.columns, pos)
