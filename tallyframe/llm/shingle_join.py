"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least a threshold.  Shingles are ordered rare first, by counts over all documents.  Sets
that similar must share a shingle among the first few of either (the prefix), so only
prefixes are shuffled and only documents that share a prefix shingle are compared.

Large groups of alike documents would make all their pairs candidates.  Documents with
equal sets count once.  Then, for each prefix shingle, all its documents are first compared
with one of them, the hub, and the links found give preliminary components.  Only pairs
across components are still open; they pass length, positional and suffix filters before
their sets are compared.  No link between components is lost, and none inside is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import blocks, in_parts, mixed, ngram_hashes, prepare, utf8, word_hashes
from tallyframe.llm.components import components
from tallyframe.session import StepTables

SHINGLE = 5
#: Similarity in hundredths.
ALIKE = 75
#: Counters for the frequency of shingles, as a power of two.  They only decide the
#: order, so shared counters cost time, never a link.
COUNTER_BITS = 21
#: Documents with a shingle in common up to which each is checked for a possible partner
#: as soon as they meet; larger groups pass that check as a whole.
SMALL_GROUP = 256
#: Documents up to which the list of those to read again is broadcast.
BROADCAST_ROWS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (text, hash) ordered by both.

    A text with fewer words has one shingle, all of them; one without words has none."""
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = ngram_hashes(words, SHINGLE)
    whole = owner[: len(runs)] == owner[SHINGLE - 1 :] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    only = [ngram_hashes(words[first[d] : first[d + 1]], int(counts[d])) for d in short]
    texts = np.concatenate([owner[: len(runs)][whole], short])
    hashes = np.concatenate([runs[whole], *only]) if len(only) else runs[whole]
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[new], hashes[new]


def _digests(texts: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text a 64-bit digest of its set, and the set's size."""
    sizes = np.bincount(texts, minlength=count)
    sums = np.zeros(count + 1, np.uint64)
    sums[1:] = np.cumsum(np.bincount(texts, minlength=count)).astype(np.uint64)
    totals = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes), dtype=np.uint64)])
    ends = sums.astype(np.int64)
    return mixed(totals[ends[1:]] - totals[ends[:-1]] + sizes.astype(np.uint64)).view(np.int64), sizes


def _survey(docs: DataFrame) -> DataFrame:
    """Per document its set's digest and size; per task the shingle counters, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        names = ["doc_id", "node", "size", "part", "counters"]
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            nodes, sizes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for a, b in blocks(offsets):
                place = offsets[a : b + 1]
                texts, hashes = shingle_sets(data[place[0] : place[-1]], place - place[0])
                np.add.at(counters, (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), np.uint32(1))
                nodes[a:b], sizes[a:b] = _digests(texts, hashes, b - a)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(nodes), pa.array(sizes),
                pa.nulls(len(nodes), pa.int32()), pa.nulls(len(nodes), pa.binary())], names)
        if counters.any():
            parts = [p.tobytes() for p in np.split(counters, 32)]
            yield pa.RecordBatch.from_arrays([
                *(pa.nulls(32, pa.int64()) for _ in range(3)), pa.array(range(32), pa.int32()), pa.array(parts, pa.binary())], names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, node long, size long, part int, counters binary")


def _frequencies(survey: DataFrame) -> np.ndarray:
    """The counters over all documents: a table of fixed size, whatever the corpus."""

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << COUNTER_BITS) // 32, np.uint64)
        for counters in part["counters"]:
            total += np.frombuffer(counters, np.uint32)
        return pd.DataFrame({"part": part["part"][:1], "total": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    parts = survey.where("part IS NOT NULL").select("part", "counters").groupBy("part").applyInPandas(add, "part int, total binary")
    found = {r[0]: r[1] for r in parts.collect()}
    zero = bytes((1 << COUNTER_BITS) // 8)
    return np.frombuffer(b"".join(found.get(i, zero) for i in range(32)), np.uint32)


def _shared_prefixes(docs: DataFrame, frequencies: np.ndarray, alike: int) -> DataFrame:
    """Prefix shingles that different sets share: (token, node, size, place), place from 0.

    Tasks send each range of shingle hashes its part as packed arrays, so that the many
    shingles found in one set only never become rows."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequencies)
    bits = max(1, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    kind = np.dtype([("token", np.uint64), ("node", np.int64), ("size", np.uint32), ("place", np.uint32)])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 2500):
            data, offsets = utf8(batch.column("text"))
            found = []
            for a, b in blocks(offsets):
                place = offsets[a : b + 1]
                texts, hashes = shingle_sets(data[place[0] : place[-1]], place - place[0])
                nodes, sizes = _digests(texts, hashes, b - a)
                often = shared.value[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                order = np.lexsort((hashes, often, texts))
                rank = np.arange(len(texts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                own = sizes[texts]
                kept = rank < own - (own * alike + 99) // 100 + 1  # texts are in order already
                rows = np.empty(int(kept.sum()), kind)
                rows["token"], rows["node"] = hashes[order][kept], nodes[texts[kept]]
                rows["size"], rows["place"] = own[kept], rank[kept]
                found.append(rows)
            rows = np.concatenate(found) if found else np.empty(0, kind)
            rows = rows[np.lexsort((rows["node"], rows["token"]))]
            new = np.ones(len(rows), bool)
            new[1:] = (rows["token"][1:] != rows["token"][:-1]) | (rows["node"][1:] != rows["node"][:-1])
            rows = rows[new]
            ranges = (rows["token"] >> np.uint64(64 - bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(ranges, prepend=-1))
            pieces = [_packed(rows[i:j]) for i, j in zip(starts, [*starts[1:], len(rows)])]
            yield pa.RecordBatch.from_arrays([pa.array(ranges[starts]), pa.array(pieces, pa.binary())], ["range", "rows"])

    def common(part: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([_unpacked(r, kind) for r in part["rows"]])
        rows = rows[np.lexsort((rows["node"], rows["token"]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows["token"][1:] != rows["token"][:-1]) | (rows["node"][1:] != rows["node"][:-1])
        rows = rows[new]
        rows = rows[_with_partner(rows, alike)]
        hubs = _hubs(rows)
        return pd.DataFrame({"token": rows["token"].view(np.int64), "node": rows["node"], "hub": rows["node"][hubs],
                             "size": rows["size"].astype(np.int64), "place": rows["place"].astype(np.int64),
                             "hub_size": rows["size"][hubs].astype(np.int64), "hub_place": rows["place"][hubs].astype(np.int64)})

    sent = docs.select("text").mapInArrow(prefixes, "range long, rows binary")
    return sent.groupBy("range").applyInPandas(
        common, "token long, node long, hub long, size long, place long, hub_size long, hub_place long")


def _with_partner(rows: np.ndarray, alike: int) -> np.ndarray:
    """Which rows, ordered by token, have another of the same token that they may link with
    (by the filters of :func:`_may_link`); in a large group all of them."""
    tokens, sizes = rows["token"], rows["size"].astype(np.int64)
    rest = sizes - rows["place"]
    found = np.zeros(len(rows), bool)
    first = np.arange(len(rows))
    for step in range(1, SMALL_GROUP + 1):
        first = first[first + step < len(rows)]
        first = first[tokens[first] == tokens[first + step]]
        if not len(first):
            break
        other = first + step
        if step == SMALL_GROUP:
            found[np.isin(tokens, tokens[first])] = True
        most = np.minimum(rest[first], rest[other]) * (100 + alike)
        both = first[most >= alike * (sizes[first] + sizes[other])]
        found[both] = found[both + step] = True
    return found


def _hubs(rows: np.ndarray) -> np.ndarray:
    """For each row the row of its token's hub.  What a copy adds to its original is rare and
    comes first, so a shared shingle comes earliest in the set with fewest additions."""
    order = np.lexsort((rows["node"], rows["place"], rows["token"]))
    starts = np.flatnonzero(np.diff(rows["token"][order], prepend=~rows["token"][order][:1]))
    return np.repeat(order[starts], np.diff(starts, append=len(rows)))


def _packed(rows: np.ndarray) -> bytes:
    """Rows ordered by token as bytes that compress well: steps between tokens, and the
    bytes of equal weight of each column together."""
    columns = [np.diff(rows["token"], prepend=np.uint64(0)), *(rows[c] for c in ("node", "size", "place"))]
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(rows), -1).T.tobytes() for c in columns)


def _unpacked(packed: bytes, kind: np.dtype) -> np.ndarray:
    count = len(packed) // kind.itemsize
    rows, at = np.empty(count, kind), 0
    for name in kind.names:
        width = kind[name].itemsize
        planes = np.frombuffer(packed, np.uint8, count * width, at).reshape(width, count)
        rows[name] = np.ascontiguousarray(planes.T).view(kind[name]).reshape(count)
        at += count * width
    rows["token"] = np.cumsum(rows["token"], dtype=np.uint64)
    return rows


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole sets of the ``wanted`` documents (doc_id, node), as sorted packed hashes."""
    few = wanted.count() <= BROADCAST_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            sets: list[bytes] = []
            for a, b in blocks(offsets):
                place = offsets[a : b + 1]
                texts, hashes = shingle_sets(data[place[0] : place[-1]], place - place[0])
                cuts = np.searchsorted(texts, np.arange(b - a + 1))
                sets.extend(hashes[i:j].tobytes() for i, j in zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id")
    return chosen.select("node", "text").mapInArrow(pack, "node long, shingles binary")


def similar(a: np.ndarray, b: np.ndarray, alike: int = ALIKE) -> bool:
    """Whether two sorted sets reach the similarity; disjoint parts of the hash space bound
    the overlap first (the suffix filter), which settles most pairs that do not."""
    cuts = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    counts = [np.diff(np.searchsorted(s, cuts), prepend=0, append=len(s)) for s in (a, b)]
    counts = [np.append(c[:-1], len(s) - c[:-1].sum()) for c, s in zip(counts, (a, b))]
    most = int(np.minimum(*counts).sum())
    if 100 * most < alike * (len(a) + len(b) - most):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= alike * (len(a) + len(b) - both)


def _verified(pairs: DataFrame, sets: DataFrame, alike: int) -> DataFrame:
    """Those of the (a, b) pairs whose sets are similar."""

    def check(one: pa.Array, other: pa.Array) -> pa.Array:
        arrays = ([np.frombuffer(s.as_py(), np.uint64) for s in side] for side in (one, other))
        return pa.array([similar(x, y, alike) for x, y in zip(*arrays)], pa.bool_())

    check.__annotations__ = {"one": pa.Array, "other": pa.Array, "return": pa.Array}
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b")), "b")
    return joined.where(F.arrow_udf(check, "boolean")("_a", "_b")).select("a", "b")


def _long_enough(a: Column, b: Column, alike: int) -> Column:
    """Length filter: the smaller set has at least that share of the larger one's size."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * alike


def _may_link(one: dict[str, Column], other: dict[str, Column], alike: int) -> Column:
    """Positional filter for two documents at a prefix shingle that both have.

    In common are at most this one and what follows it in either, if it is their first.
    Similar sets pass at their first common shingle, so others need not pass."""
    most = F.least(one["size"] - one["place"], other["size"] - other["place"])
    return most * (100 + alike) >= alike * (one["size"] + other["size"])


def _with_hubs(shared: DataFrame, alike: int) -> DataFrame:
    """Pairs of each document with the hubs of its shared shingles."""
    own = {c: F.col(c) for c in ("size", "place")}
    hub = {c: F.col(f"hub_{c}") for c in ("size", "place")}
    pairs = shared.where((F.col("node") != F.col("hub")) & _long_enough(own["size"], hub["size"], alike))
    pairs = pairs.where(_may_link(own, hub, alike))
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _across(shared: DataFrame, groups: DataFrame, alike: int) -> DataFrame:
    """Pairs of different components that may still be similar.

    For each shingle, the documents outside its largest component meet all others, so a
    large component is never paired with itself."""
    placed = shared.select("token", "node", "size", "place").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_group = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("rows"))
    largest = by_group.groupBy("token").agg(
        F.max(F.struct("rows", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1").drop("groups")
    open_ = placed.join(largest, "token")
    columns = ["node", "size", "place", "component"]
    left = open_.where("component <> main").select("token", *(F.col(c).alias(f"{c}_a") for c in columns))
    right = open_.select("token", "main", *(F.col(c).alias(f"{c}_b") for c in columns))
    once = (F.col("component_b") == F.col("main")) | (F.col("component_a") < F.col("component_b"))
    one, other = ({c: F.col(f"{c}_{side}") for c in columns} for side in "ab")
    pairs = left.join(right, "token").where(
        (F.col("component_a") != F.col("component_b")) & once
        & _long_enough(one["size"], other["size"], alike) & _may_link(one, other, alike)
    )
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by links of at least
    ``alike`` hundredths similarity, itself included.  Null texts and texts without words
    have an empty set and link with nothing; texts of one to four words have one shingle.
    Sets are compared by 64-bit hashes of their shingles."""
    spark = docs.sparkSession
    prepare(spark)
    tables = StepTables(spark, "shingle-join")
    stored = tables.store

    survey = stored(_survey(docs), "survey")
    sets = survey.where("part IS NULL").select("doc_id", "node", "size")
    shared = stored(_shared_prefixes(docs, _frequencies(survey), alike), "shared")
    firsts = sets.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = stored(firsts.join(shared.select("node").distinct(), "node"), "wanted")
    shingles = stored(_sets_of(docs, wanted), "sets")
    links = stored(_verified(_with_hubs(shared, alike), shingles, alike), "links")
    across = _verified(_across(shared, components(links, "a", "b"), alike), shingles, alike)
    links = links.union(stored(across, "links-across"))
    groups = components(links, "a", "b")
    tables.keep_only("survey")
    nodes = firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = nodes.join(least, "component").select("node", "component_id")
    full = sets.where("size > 0").join(placed, "node").select("doc_id", "size", "component_id")
    alone = sets.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return full.union(alone).withColumnRenamed("size", "n_shingles")
