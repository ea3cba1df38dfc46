"""Scoring texts with an interpolated bigram model learned from the corpus.

A word's probability mixes three estimates: its share after the word before it, its share
among all words, and a uniform one.  The mix depends on how often the word before was seen,
and its weights are learned by expectation-maximisation on counts that were held out.

The counts cover all words of the corpus and are too many to send to every task.  Documents
are dealt out in blocks instead.  A block asks for the counts of the words and pairs it holds,
each once; ranges of word hashes add up what all blocks have and answer.  So a frequent word
costs one question for each block, wherever it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import blocks, mixed, prepare, utf8, word_hashes
from tallyframe.session import work_dir

#: Text of a block, in bytes.
BLOCK_TEXT = 8 << 20
#: One block in so many lends its counts to learning the weights.
HELD_BLOCKS = 10
#: Classes of context frequency: powers of two, the last one open.
BUCKETS = 24
#: Steps of a power of e in which shares are told apart while learning weights.
FINENESS = 8
END = np.uint64(0x5DEECE66D1CE4E5B)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text and before the first, and the place
    of each text's end."""
    data, offsets = utf8(texts)
    parts, counts = [np.array([END])], []
    for a, b in blocks(offsets):
        place = offsets[a : b + 1]
        words, first = word_hashes(data[place[0] : place[-1]], place - place[0])
        parts.append(np.insert(words, first[1:], END))
        counts.append(np.diff(first) + 1)
    return np.concatenate(parts), np.cumsum(np.concatenate(counts)) if counts else np.zeros(0, np.int64)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token after the first with the one before it.

    Pairs only serve estimates, for which 48 bits are enough; the zeros save a quarter of
    what blocks send."""
    return mixed(tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]) & ~np.uint64(0xFFFF)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its place among them.

    As ``np.unique`` does, in half the memory: places in a block fit in 32 bits."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    which = np.empty(len(values), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return values[new], which


def _planes(values: np.ndarray) -> bytes:
    """Numbers as few bytes that compress well: all first bytes, then all second ones, and so on.

    Most counts are small and pairs end in zeros, so bytes that are zero in all numbers are left
    out.  The first byte tells which are there; one always is, for the number of values."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    there = planes.any(axis=1)
    there[0] |= not there.any()
    return np.packbits(there, bitorder="little").tobytes() + planes[there].tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    there = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, 1), bitorder="little"))
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(len(there), -1)
    values = np.zeros((planes.shape[1], width), np.uint8)
    values[:, there] = planes.T
    return values.view(kind).reshape(-1)


def _ranges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each range of hashes begins among the sorted keys, and their number."""
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))


def _counts(docs: DataFrame, bits: int) -> DataFrame:
    """Answers to all blocks: for each range of words (kind 0) and pairs (1) the counts of their
    keys in order, ``held`` those from blocks held out.  Rows of block -1 have sums instead."""

    def ask(table: pa.Table) -> pa.Table:
        block, rows = table.column("block")[0].as_py(), []
        tokens, ends = _tokens(table.column("text"))
        learned = np.repeat(table.column("learn").to_numpy(), np.diff(ends, prepend=0))
        for kind in (0, 1):
            keys, which = _distinct(_pairs(tokens) if kind else tokens[1:])
            counts = np.bincount(which[learned], minlength=len(keys))
            cuts = _ranges(keys, bits)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    steps = np.diff(keys[a:b], prepend=np.uint64(0))
                    rows.append((kind, i, block, _planes(steps), _planes(counts[a:b].astype(np.uint32))))
        return pa.table([pa.array(c) for c in zip(*rows)], names=["kind", "range", "block", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        kind, number = table.column("kind")[0].as_py(), table.column("range")[0].as_py()
        owners = table.column("block").to_pylist()
        counts = [_from_planes(c.as_py(), np.uint32) for c in table.column("counts")]
        known, which = _distinct(np.concatenate([
            np.cumsum(_from_planes(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]))
        which = np.split(which, np.cumsum([len(c) for c in counts])[:-1])
        total, held = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        for owner, at, count in zip(owners, which, counts):
            total[at] += count
            if owner % HELD_BLOCKS == 0:
                held[at] += count
        rows = [(o, kind, number, _planes(total[at]), _planes(held[at]) if o % HELD_BLOCKS == 0 else None, 0, 0, 0)
                for o, at in zip(owners, which)]
        rows.append((-1, kind, number, None, None, int(total.sum()), int((total > 0).sum()), int(held.sum())))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["block", "kind", "range", "total", "held", "tokens", "distinct", "held_tokens"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    asked = docs.groupBy("block").applyInArrow(ask, "kind long, range long, block long, keys binary, counts binary")
    return asked.groupBy("kind", "range").applyInArrow(
        answer, "block long, kind int, range int, total binary, held binary, tokens long, distinct long, held_tokens long")


def _answered(answers: pa.Table, kind: int, column: str) -> np.ndarray:
    """The counts of a block's words or pairs, in the order of its keys."""
    rows = zip(*(answers.column(c).to_pylist() for c in ("kind", "range", column)))
    rows = sorted((r for r in rows if r[0] == kind), key=lambda r: r[1])
    return np.concatenate([_from_planes(r[2], np.int64) for r in rows])


def _estimates(
    texts: pa.Array, answers: pa.Table, docs_seen: int, but_held: bool = False
) -> tuple[np.ndarray, ...]:
    """For each token its count, its bucket and its share after the token before it, and the
    place of each text's end.  ``but_held`` leaves out the counts of blocks held out.

    How often the token before was seen is known from its own place; before a text stands an end."""
    tokens, ends = _tokens(texts)
    seen = []
    for kind in (0, 1):
        which = _distinct(_pairs(tokens) if kind else tokens[1:])[1]
        counts = _answered(answers, kind, "total")
        if but_held:
            counts = counts - _answered(answers, kind, "held")
        seen.append(counts[which])
    own, after = seen
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[np.append(0, ends[:-1])] = docs_seen
    bucket = np.minimum(np.log2(before + 1).astype(np.int8), BUCKETS - 1)
    return own, bucket, after / np.maximum(before, 1), ends


def _weights(seen: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates for each bucket, from rows of bucket, the logarithms of
    two shares in steps (-1: never seen) and how often they came together."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    if len(seen):
        bucket = seen[:, 0]
        shares = np.column_stack([*(np.where(seen[:, i] < 0, 0, np.exp(-seen[:, i] / FINENESS)) for i in (1, 2)),
                                  np.full(len(seen), uniform)])
        for _ in range(rounds):
            parts = shares * weights[bucket]
            parts *= (seen[:, 3] / parts.sum(axis=1))[:, None]
            totals = np.column_stack([np.bincount(bucket, parts[:, i], BUCKETS) for i in range(3)])
            # A little of every estimate keeps each probability above zero.
            weights = (totals + 0.01) / (totals.sum(axis=1, keepdims=True) + 0.03)
    return weights


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of every text under a model of the documents where ``learn`` holds.

    ``docs`` needs doc_id and text; other columns serve ``learn`` only.  A text's tokens are its
    lower-cased words and one end.  Returns doc_id, n_tokens, n_known (tokens that the learned
    texts have), train_tokens, base_score (from word counts with a tenth added to each) and
    score.  Null counts as empty: one token, the end.  With nothing to learn from, all
    estimates are uniform.  Repeated rows are learned and scored each."""
    spark = docs.sparkSession
    prepare(spark)
    folder = work_dir(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # With fewer blocks, those held out would leave little or nothing to compare them with.
    count = max(HELD_BLOCKS, -(-size // BLOCK_TEXT))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block")
    dealt = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"), block)
    # With a range for each block at least, a range has about as many words and pairs as a block.
    ranges = max(2, count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits = (ranges - 1).bit_length()
    counts = _counts(dealt, bits)
    counts.write.parquet(f"{folder}/counts")
    answers = spark.read.schema(counts.schema).parquet(f"{folder}/counts")
    tokens, distinct, held = (
        x or 0 for x in answers.where("block = -1 AND kind = 0").agg(F.sum("tokens"), F.sum("distinct"), F.sum("held_tokens")).first()
    )
    ends = dealt.where("learn").groupBy((F.col("block") % HELD_BLOCKS == 0).alias("held")).count().collect()
    held_docs, all_docs = sum(r["count"] for r in ends if r["held"]), sum(r["count"] for r in ends)
    uniform = 1 / (distinct + 1)

    def observe(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, bucket, after, stops = _estimates(table.column("text"), answers, all_docs - held_docs, True)
        shares = after, own / max(tokens - held, 1)
        learned = np.repeat(table.column("learn").to_numpy(), np.diff(stops, prepend=0))
        steps = [np.where(s > 0, np.rint(-np.log(np.maximum(s, 1e-300)) * FINENESS), -1).astype(np.int64) for s in shares]
        rows, times = np.unique(np.column_stack([bucket, *steps])[learned], axis=0, return_counts=True)
        return pa.table([*(pa.array(rows[:, i]) for i in range(3)), pa.array(times)], names=["bucket", "after", "alone", "times"])

    apart = dealt.where(F.col("block") % HELD_BLOCKS == 0), answers.where((F.col("block") >= 0) & (F.col("block") % HELD_BLOCKS == 0))
    seen = apart[0].groupBy("block").cogroup(apart[1].groupBy("block")).applyInArrow(
        observe, "bucket long, after long, alone long, times long")
    seen = seen.groupBy("bucket", "after", "alone").agg(F.sum("times")).collect()  # classes, not documents
    weights = _weights(np.array([tuple(r) for r in seen], np.int64).reshape(-1, 4), uniform)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, bucket, chance, stops = _estimates(table.column("text"), answers, all_docs)
        begins = np.append(0, stops[:-1])
        chance *= weights[bucket, 0]
        chance += weights[bucket, 1] * (own / max(tokens, 1))
        chance += weights[bucket, 2] * uniform
        base = (own + 0.1) / (tokens + 0.1 * (distinct + 1))
        known = np.add.reduceat((own > 0).astype(np.int64), begins)
        logs = [np.add.reduceat(np.log10(x, out=x), begins) for x in (base, chance)]
        return pa.table([
            table.column("doc_id"), pa.array(np.diff(stops, prepend=0)), pa.array(known),
            pa.array(np.full(len(stops), tokens)), pa.array(logs[0]), pa.array(logs[1]),
        ], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
