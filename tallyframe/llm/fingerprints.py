"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest run of words not seen as a phrase
before (LZ78 over words).  Similar texts yield similar phrase sets, as they would help
to compress each other.  The fingerprint keeps the smallest phrase hash in each of many
bins; the share of equal bins estimates the Jaccard similarity of the phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import LOWER, blocks, mixed, prefix_hashes, prepare, segment_hashes, utf8, word_bounds

#: Bins of a fingerprint, a power of two; each shows as four hexadecimal digits.
BINS = 128
EMPTY = 0xFFFF
#: A longer word, as in scripts without spaces, counts as its single characters.
LONG_WORD = 32
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, long ones cut into characters, and each text's first one (and the total)."""
    starts, ends, first = word_bounds(data, offsets)
    long = ends - starts > LONG_WORD
    if long.any():
        depth = np.zeros(len(data) + 1, np.int8)
        depth[starts[long]] = 1
        depth[ends[long]] -= 1
        characters = np.flatnonzero((np.cumsum(depth[:-1]) > 0) & ((data & 0xC0) != 0x80))
        both = np.union1d(starts, characters)
        word_ends = ends[np.searchsorted(starts, both, "right") - 1]
        starts, ends = both, np.minimum(np.append(both[1:], len(data)), word_ends)
        first = np.searchsorted(starts, offsets)
    return segment_hashes(prefix_hashes(LOWER[data]), starts, ends), first


def phrases(symbols: list[int]) -> set[int]:
    """Hashes of the phrases of one text; a phrase unfinished at the end counts too."""
    seen: set[int] = set()
    phrase = 0
    for symbol in symbols:
        phrase = ((phrase ^ symbol) * _FACTOR) & _MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of bins for each text; null counts as empty."""
    found = np.full((len(texts), BINS), EMPTY, np.uint16)
    data, offsets = utf8(texts)
    for a, b in blocks(offsets):
        part = offsets[a : b + 1]
        symbols, first = _symbols(data[part[0] : part[-1]], part - part[0])
        sets = [phrases(symbols[i:j].tolist()) for i, j in zip(first, first[1:])]
        owners = np.repeat(np.arange(a, b), [len(s) for s in sets])
        hashes = mixed(np.fromiter((h for s in sets for h in s), np.uint64, len(owners)))
        values = np.minimum((hashes & np.uint64(0xFFFF)).astype(np.uint16), EMPTY - 1)
        np.minimum.at(found, (owners, (hashes >> np.uint64(65 - BINS.bit_length())).astype(np.int64)), values)
    return found


def as_text(bins: np.ndarray) -> list[str]:
    """Each row of bins as hexadecimal text."""
    return [row.tobytes().hex() for row in bins.astype(">u2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarities of phrase sets, row by row; 1 for two empty ones."""
    used = np.count_nonzero((a != EMPTY) | (b != EMPTY), axis=1)
    same = np.count_nonzero((a == b) & (a != EMPTY), axis=1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of another."""
    kept = len(text) - len(text) // 4
    return text[:kept] + following[: len(text) - kept]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add fingerprint (hexadecimal text) to ``docs``, which needs text; other columns are
    kept, except one of that name.  Null counts as empty; equal texts have equal fingerprints."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(as_text(fingerprints(texts)), pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.drop("fingerprint").withColumn("fingerprint", F.arrow_udf(run, "string")("text"))


def _in_stretches(docs: DataFrame) -> DataFrame:
    """Deal the rows out by stretches of doc_id, each with the first row of the next
    stretch (after the last, of the first) as its closing row, marked ``_next``.

    Only doc_id is read to find the stretches' ends: some quantiles, as many as there are
    shuffle partitions times four, whatever the ids look like."""
    spark = docs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)], 20 * count)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))  # a stretch starts after each

    def stretch(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)))

    stretch.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    number = F.arrow_udf(stretch, "long")
    firsts = docs.select("doc_id", number("doc_id").alias("_stretch")).groupBy("_stretch").agg(F.min("doc_id").alias("id"))
    heads = sorted((tuple(r) for r in firsts.collect()))  # a row for each stretch
    closes = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    first = np.array(sorted(h for h in closes if h is not None), np.int64)
    before = np.array([closes[h] for h in first.tolist()], np.int64)

    def places(ids: pa.Array) -> pa.Array:
        """The id's stretch, and the one that it closes, if any."""
        own = stretch(ids).to_pylist()
        values = ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(first, values), max(0, len(first) - 1))
        opens = (first[at] == values) if len(first) else np.zeros(len(values), bool)
        return pa.array([[o, int(before[a])] if h else [o] for o, a, h in zip(own, at, opens)], pa.list_(pa.int64()))

    places.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    placed = docs.select("doc_id", "text", F.posexplode(F.arrow_udf(places, "array<long>")("doc_id")).alias("_next", "_stretch"))
    return placed.repartition("_stretch").sortWithinPartitions("_stretch", "_next", "doc_id")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How robust and how distinctive fingerprints are on a corpus.

    ``docs`` needs doc_id (a whole number, unique) and text; null texts count as empty.
    Returns for each document doc_id, n_chars, edited_sha256 (of its edited form, see
    :func:`edited`; the following document is the next by doc_id, after the last
    the first), fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited form and to the following document).  One document is its own next one."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # a batch's last row waits for the next batch
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            held = rows.slice(len(rows) - 1)
            stretch, closing, ids = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("_stretch", "_next", "doc_id"))
            at = np.flatnonzero((stretch[:-1] == stretch[1:]) & (closing[:-1] == 0))
            if not len(at):
                continue
            texts = [text or "" for text in rows.column("text").to_pylist()]
            changed = [edited(texts[i], texts[i + 1]) for i in at]
            own, other = fingerprints(rows.column("text")), fingerprints(pa.array(changed, pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[at]),
                pa.array([len(texts[i]) for i in at]),
                pa.array([hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in changed]),
                pa.array(as_text(own[at])),
                pa.array(as_text(other)),
                pa.array(likeness(own[at], other)),
                pa.array(likeness(own[at], own[at + 1])),
            ], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return _in_stretches(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
