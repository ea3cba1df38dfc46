"""Keyed table operators: latest row per key and replace-by-key upserts.

Both are built from aggregates and joins on the key, so a key's rows are
combined map-side and no key is gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_struct(order: list[str], values: list[str]) -> Column:
    """Pick, per group, the values of the row that is greatest in ``order``
    (remaining ties broken by the values themselves, so the pick is repeatable)."""
    return F.max(F.struct(*[F.col(c) for c in order + values]))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key (a null key is a key of its own): the row greatest in
    ``order``, other columns breaking remaining ties so the choice is
    repeatable.  An aggregate of structs, so a key's rows are combined
    map-side, not gathered in one task."""
    values = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(latest_struct(order, values).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + values]).select(*df.columns)


def upsert_replace(target: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key has no update, plus all ``updates``.

    ``updates`` must hold one row per key.  Keys compare null-safely.  A left
    anti join and a union: both sides are shuffled once on the key."""
    if target is None:
        return updates
    renamed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(renamed[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(renamed, cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
