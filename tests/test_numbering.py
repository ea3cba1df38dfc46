"""Positions within groups match a brute-force numbering, also for a group that
holds most rows and spans several partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.operators.numbering import number_within


def test_positions_follow_order_within_skewed_groups(spark):
    # One group holds 90% of the rows.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(99)).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("k"),
        F.col("id"),
    )
    out = number_within(df, ["g"], ["k", "id"], partitions=8).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.k, r.id, r.pos))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, _, p in rows] == list(range(1, len(rows) + 1))


def test_positions_without_order_are_a_permutation(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), "id").repartition(6)
    out = number_within(df, ["g"]).groupBy("g").agg(F.collect_list("pos").alias("p")).collect()
    for r in out:
        assert sorted(r.p) == list(range(1, 1001))
