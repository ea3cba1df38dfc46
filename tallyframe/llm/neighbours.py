"""Approximate nearest neighbours by largest inner product, with vantage-point trees.

Vectors are dealt out to shards, and each shard gets a tree: a node keeps a vantage
point and splits the others by their distance to it.  One more coordinate gives all
vectors of a shard the same length, so the largest inner product is the smallest
distance.  A search skips a subtree when the triangle inequality says that it is too
far away; with ``slack`` below one it skips subtrees that are only probably too far.
Equal vectors are kept once in a tree, with all their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.arrays import prepare
from tallyframe.session import checkpoint_root

#: Vectors of a leaf, compared with a block of queries in one matrix product.
LEAF = 512


@dataclass
class Node:
    """A leaf's rows, or a vantage point with the distances of the two subtrees to it."""

    rows: np.ndarray | None
    point: np.ndarray | None = None
    inner: Node | None = None
    outer: Node | None = None
    inner_most: float = 0.0
    outer_least: float = 0.0


def build(points: np.ndarray, rows: np.ndarray, random: np.random.Generator) -> Node:
    """A tree over the ``rows`` of ``points``."""
    if len(rows) <= LEAF:
        return Node(rows)
    point = points[random.choice(rows)]
    far = np.linalg.norm(points[rows] - point, axis=1)
    order = np.argsort(far, kind="stable")
    half = len(rows) // 2
    if far[order[0]] == far[order[-1]]:
        return Node(rows)
    inner, outer = rows[order[:half]], rows[order[half:]]
    return Node(None, point, build(points, inner, random), build(points, outer, random),
                float(far[order[half - 1]]), float(far[order[half]]))


class Shard:
    """The vectors of one shard and their tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        distinct, seen, which = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        by_id = np.argsort(seen)  # distinct vectors in the order of their smallest ids
        self.vectors, self.which = distinct[by_id], np.argsort(by_id)[which.reshape(-1)]
        lengths = (self.vectors**2).sum(axis=1)
        self.length = float(lengths.max(initial=0))
        rest = np.sqrt(np.maximum(0, self.length - lengths))
        self.points = np.column_stack([self.vectors, rest])
        #: Rows of ids, ascending, by distinct vector.
        self.members = np.argsort(self.which, kind="stable")
        self.first = np.searchsorted(self.which[self.members], np.arange(len(self.vectors) + 1))
        self.tree = build(self.points, np.arange(len(self.vectors)), np.random.default_rng(3))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, slack: float) -> Iterator[tuple]:
        """For each query its ``k`` best (query id, vector id, inner product), without itself.

        Each query keeps ``k + 1`` distinct vectors, since one of them may be its own only."""
        want = min(k + 1, len(self.vectors))
        score = np.full((len(queries), want), -np.inf)
        found = np.full((len(queries), want), -1)
        targets = np.column_stack([queries, np.zeros(len(queries))])
        sizes = (queries**2).sum(axis=1) + self.length

        def visit(node: Node, asked: np.ndarray, seen: np.ndarray | None, first: bool) -> None:
            """Search below ``node``: one leaf for each query at first, then all leaves in reach."""
            if not len(asked):
                return
            if node.rows is not None:
                if not first:
                    asked = asked[seen[asked] != id(node)]
                for some in np.array_split(asked, max(1, len(asked) // 1024)):
                    if len(some):
                        self._compare(node.rows, queries, some, score, found)
                if first:
                    seen[asked] = id(node)
                return
            far = np.linalg.norm(targets[asked] - node.point, axis=1)
            if first:
                near = far <= (node.inner_most + node.outer_least) / 2
                visit(node.inner, asked[near], seen, True)
                visit(node.outer, asked[~near], seen, True)
                return
            reach = slack * np.sqrt(np.maximum(0, sizes[asked] - 2 * score[asked].min(axis=1))) * (1 + 1e-9) + 1e-9
            visit(node.inner, asked[far - node.inner_most <= reach], seen, False)
            reach = slack * np.sqrt(np.maximum(0, sizes[asked] - 2 * score[asked].min(axis=1))) * (1 + 1e-9) + 1e-9
            visit(node.outer, asked[node.outer_least - far <= reach], seen, False)

        seen = np.zeros(len(queries), np.int64)
        everyone = np.arange(len(queries))
        visit(self.tree, everyone, seen, True)
        visit(self.tree, everyone, seen, False)
        for i in everyone:
            best = found[i][found[i] >= 0]
            rows = np.concatenate([self.members[self.first[b] : self.first[b + 1]][: k + 1] for b in best])
            rows = rows[self.ids[rows] != own[i]]
            exact = (self.vectors[self.which[rows]] * queries[i]).sum(axis=1)
            for j in np.lexsort((self.ids[rows], -exact))[:k]:
                yield own[i], self.ids[rows[j]], exact[j]

    def _compare(self, rows, queries, asked, score, found) -> None:
        """Merge a leaf's best rows into those that the asked queries have."""
        want = score.shape[1]
        products = queries[asked] @ self.vectors[rows].T
        products, names = _largest(products, np.broadcast_to(rows, products.shape), want)
        both, who = np.hstack([score[asked], products]), np.hstack([found[asked], names])
        score[asked], found[asked] = _largest(both, who, want)


def _largest(values: np.ndarray, names: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest values of each row and their names; of equal values those with smaller names."""
    if values.shape[1] <= count:
        return values, names
    top = np.argpartition(-values, count - 1, axis=1)[:, :count]
    least = np.take_along_axis(values, top, 1).min(axis=1)
    tied = np.flatnonzero((values >= least[:, None]).sum(axis=1) > count)
    if len(tied):
        top[tied] = np.lexsort((names[tied], -values[tied]))[:, :count]
    return np.take_along_axis(values, top, 1), np.take_along_axis(names, top, 1)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and all its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, slack: float = 0.9, shard_rows: int = 50_000
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query vector.

    Both tables need vec_id and embedding (an array of numbers); other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score, in double precision;
    equal scores rank by vec_id.  A vector is never its own neighbour.  Unusable vectors
    (see :func:`usable`) take no part, nor do those of another length than the query.
    ``slack`` 1 makes the search exact, less makes it faster; ``shard_rows`` bounds a
    shard, so more vectors mean more shards.  A block of queries meets every shard."""
    spark = vectors.sparkSession
    prepare(spark)
    checkpoint_root(spark)

    def prepared(table: DataFrame) -> DataFrame:
        doubles = F.col("embedding").cast("array<double>")
        return table.select(F.col("vec_id").cast("long"), doubles.alias("embedding")).where(usable(F.col("embedding")))

    base = prepared(vectors).withColumn("_size", F.size("embedding"))
    shards = max(1, -(-vectors.count() // shard_rows))
    # Each part of the queries builds the shards' trees anew: only as many parts as keep
    # all tasks busy or as bound the queries of a task.
    asked_rows = queries.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(-(-tasks // shards), asked_rows // 500), -(-asked_rows // 20_000))
    base = base.withColumn("_shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = prepared(queries).withColumns({
        "_size": F.size("embedding"),
        "_part": F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(parts)),
        "_shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))),
    })
    base = base.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def search(asked: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or base.empty:
            return pd.DataFrame({n: pd.Series(dtype="float64" if n == "score" else "int64") for n in names})
        shard = Shard(base["vec_id"].to_numpy(), np.stack(base["embedding"]))
        return pd.DataFrame(shard.search(asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k, slack), columns=names)

    keys = ["_shard", "_part", "_size"]
    found = asked.groupBy(keys).cogroup(base.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
