"""Long byte strings that occur more than once in a corpus, by suffix arrays.

A suffix array of a whole corpus fits no machine, so equal strings are first brought
together.  Every string of ``length`` bytes has an anchor, the piece in it with the least
hash; equal strings have equal anchors at equal places.  A document is cut into stretches,
each with all strings of one anchor.  Equal stretches are repeats as a whole.  Where
different stretches have equal anchors, one suffix array over them finds what they share:
a stack scan of its common-prefix intervals yields the maximal repeats, those whose
occurrences differ in the byte before them, with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import blocks, prefix_hashes, prepare, segment_hashes, utf8, word_bounds, word_hashes
from tallyframe.session import StepTables

LENGTH = 400
#: Bytes of an anchor: long, so that different texts seldom share one by chance.
ANCHOR = 128
#: Stretches of one suffix array, about.
ARRAY_STRETCHES = 1000
#: Different stretches with one anchor beyond which their strings are dealt out one by one: some megabytes.
LARGE_GROUP = 5_000
#: Documents up to which the list of stretches to read again is broadcast.
BROADCAST_ROWS = 1_000_000
#: Words in a row that make a long passage.  Many such passages have fewer than ``LENGTH`` bytes.
PASSAGE = 51
#: Bytes that stand for a word where runs of words are compared.
WORD = 4
#: How tasks get strings and their offsets from a column of texts.  They do it where they use the
#: strings, as a step of its own would take each task another Python worker.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of each text: text, first and last start of a string, anchor and content hash."""
    anchor = min(ANCHOR, max(1, length // 3))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    if len(data) < length:
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    sums = prefix_hashes(data)
    places = np.arange(len(data) - anchor + 1)
    hashes = segment_hashes(sums, places, places + anchor)
    bits = np.uint64(int(len(data)).bit_length())
    least = _sliding_least((hashes >> bits << bits) | places.astype(np.uint64), length - anchor + 1)
    owner = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(np.arange(len(owner)) + length <= ends[: len(owner)])
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (owner[starts[1:]] != owner[starts[:-1]]) | (ends[starts[1:]] != ends[starts[:-1]])
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else first
    texts = np.searchsorted(offsets, first, "right") - 1
    return texts, first - offsets[texts], last - offsets[texts], hashes[owner[first]], segment_hashes(sums, first, last + length)


def suffix_array(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces' joined bytes (separators are -1), suffixes of them in order and, for each, the
    length it has in common with the one before, or 0 below ``length``.

    Suffixes are left out at which no maximal repeat can begin: those whose first ``length`` bytes
    are nowhere else, and those where all equal strings have the same byte before them."""
    joined = b"".join(piece + b"\0" for piece in pieces)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    breaks = np.cumsum(sizes) - 1
    text = np.frombuffer(joined, np.uint8).astype(np.int16)
    text[breaks] = -1
    sums = prefix_hashes(np.frombuffer(joined, np.uint8))

    counts = np.maximum(sizes - length, 0)
    starts = np.arange(counts.sum()) + np.repeat(breaks + 1 - sizes - np.cumsum(counts) + counts, counts)
    if not len(starts):
        return text, starts, starts
    hashes = segment_hashes(sums, starts, starts + length)
    order = np.argsort(hashes)
    hashes, starts = hashes[order], starts[order]
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    times = np.diff(np.append(heads, len(starts)))
    before = text[starts - 1]  # before the first piece comes the last separator
    least = np.minimum.reduceat(before, heads)
    begins = (times > 1) & ((least < 0) | (least != np.maximum.reduceat(before, heads)))
    chosen = np.repeat(begins, times)
    starts, groups = starts[chosen], np.repeat(np.arange(len(heads)), times)[chosen]

    ends = breaks[np.searchsorted(breaks, starts)]
    rows = sorted(
        (group, joined[start + length : end], start, end)
        for group, start, end in zip(groups.tolist(), starts.tolist(), ends.tolist())
    )
    groups, starts, ends = (np.array([row[i] for row in rows], np.int64) for i in (0, 2, 3))
    one, other, same = starts[:-1], starts[1:], groups[1:] == groups[:-1]
    low, high = np.where(same, length, 0), np.where(same, np.minimum(ends[:-1] - one, ends[1:] - other), 0)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = segment_hashes(sums, one, one + middle) == segment_hashes(sums, other, other + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return text, starts, np.append(np.zeros(min(1, len(starts)), np.int64), low)


def maximal_repeats(
    text: np.ndarray, order: np.ndarray, common: np.ndarray, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``length`` bytes: their length and all their places.

    The stack holds the open intervals of suffixes with a common prefix.  An interval counts
    if the bytes before its suffixes differ; otherwise the repeat goes on to the left."""
    near = np.flatnonzero(common >= length)
    before = np.where(order > 0, text[order - 1], -1)
    for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
        if not len(run):
            continue
        open_ = [(int(common[run[0]]), int(run[0]) - 1)]
        for at in [*run[1:].tolist(), int(run[-1]) + 1]:
            depth = int(common[at]) if at <= run[-1] else 0
            first = at - 1
            while open_ and open_[-1][0] > depth:
                size, first = open_.pop()
                left = before[first:at]
                if left[0] == -1 or (left != left[0]).any():
                    yield size, order[first:at]
            if depth and (not open_ or open_[-1][0] < depth):
                open_.append((depth, first))


def _shared_spans(pieces: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each piece its stretches that occur elsewhere in the pieces too, merged."""
    text, order, common = suffix_array(pieces, length)
    edges = np.zeros(len(text) + 1, np.int64)
    for size, places in maximal_repeats(text, order, common, length):
        np.add.at(edges, places, 1)
        np.add.at(edges, places + size, -1)
    covered = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
    starts, stops = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
    begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in pieces])])
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for a, b in zip(starts.tolist(), stops.tolist()):
        piece = int(np.searchsorted(begins, a, "right")) - 1
        found[piece].append((a - int(begins[piece]), b - int(begins[piece])))
    return found


def _stretch_table(docs: DataFrame, length: int, read: Reader) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = read(batch.column("text"))
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            for a, b in blocks(offsets):
                place = offsets[a : b + 1]
                texts, first, last, anchor, content = stretches(data[place[0] : place[-1]], place - place[0], length)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    ids[a:b][texts], first, last, anchor.view(np.int64), content.view(np.int64))],
                    ["doc_id", "first", "last", "anchor", "content"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, first long, last long, anchor long, content long")


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int, read: Reader) -> DataFrame:
    """The bytes of the ``wanted`` stretches (doc_id, first, last, anchor, rows, large)."""
    fields = ["first", "last", "anchor", "rows", "large"]
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("places"))
    chosen = docs.select("doc_id", "text").join(F.broadcast(lists) if wanted.count() <= BROADCAST_ROWS else lists, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = read(batch.column("text"))
            rows = []
            for doc_id, begin, places in zip(batch.column("doc_id").to_pylist(), offsets, batch.column("places").to_pylist()):
                for p in places:
                    piece = data[begin + p["first"] : begin + p["last"] + length].tobytes()
                    rows.append((doc_id, *(p[f] for f in fields), piece))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", *fields, "piece"])

    return chosen.mapInArrow(cut, "doc_id long, first long, last long, anchor long, rows long, large boolean, piece binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH, read: Reader = utf8) -> DataFrame:
    """Where documents hold strings of ``length`` bytes that also start anywhere else:
    (doc_id, start, stop) in bytes of what ``read`` makes of the text, by default its UTF-8 bytes;
    spans of a document may overlap."""
    spark = docs.sparkSession
    prepare(spark)
    tables = StepTables(spark, "repeats")
    stored = tables.store

    table = stored(_stretch_table(docs, length, read), "stretches")
    contents = table.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("rows"), *(F.first(c).alias(c) for c in ("doc_id", "first", "last"))
    )
    contents = stored(contents.withColumn("rows", F.col("rows").cast("long")), "contents")
    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    again = contents.where("rows > 1").select("content")
    whole = table.join(again, "content", "left_semi").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    open_ = contents.join(anchors, "anchor").select(
        "doc_id", "first", "last", "anchor", "rows", (F.col("kinds") > LARGE_GROUP).alias("large")
    )
    open_ = stored(open_, "open")
    pieces = stored(_cut_out(docs, open_, length, read), "pieces")
    arrays = max(1, pieces.where("NOT large").count() // ARRAY_STRETCHES)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        spans = [(d, f + a, f + b) for d, f, n, found in zip(
            group["doc_id"], group["first"], group["rows"], _shared_spans(list(group["piece"]), length)
        ) if n == 1 for a, b in found]
        return pd.DataFrame(spans, columns=["doc_id", "start", "stop"]).astype("int64")

    shared = pieces.where("NOT large").select("doc_id", "first", "rows", "anchor", "piece").groupBy(F.pmod("anchor", F.lit(arrays))).applyInPandas(
        compare, "doc_id long, start long, stop long")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, first, piece in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "piece"))):
                sums = prefix_hashes(np.frombuffer(piece, np.uint8))
                starts = np.arange(len(piece) - length + 1)
                hashes = segment_hashes(sums, starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), doc_id)), pa.array(starts + first), pa.array(hashes)], ["doc_id", "start", "string"])

    each = pieces.where("large").mapInArrow(strings, "doc_id long, start long, string long")
    often = each.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string")
    single = each.join(often, "string").select("doc_id", "start", (F.col("start") + length).alias("stop"))
    spans = stored(whole.union(shared).union(single), "spans")
    tables.keep_only("spans")
    return spans


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text as a string with a hash of ``WORD`` bytes for each word, and the strings' offsets."""
    data, offsets = utf8(texts)
    codes, counts = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
    for a, b in blocks(offsets):
        place = offsets[a : b + 1]
        hashes, first = word_hashes(data[place[0] : place[-1]], place - place[0])
        codes.append((hashes >> np.uint64(64 - 8 * WORD)).astype(f"u{WORD}").view(np.uint8))
        counts.append(np.diff(first))
    return np.concatenate(codes), WORD * np.cumsum(np.concatenate(counts))


def repeated_runs(docs: DataFrame, words: int) -> DataFrame:
    """Where documents hold runs of ``words`` words that also start anywhere else: (doc_id,
    start, stop), counted in words.  Case and the white space between words make no difference.

    Texts are compared as strings with a hash of ``WORD`` bytes for each word.  Hashes that
    agree in part can lengthen a match by less than a word, which rounding takes off again."""
    start, stop = F.ceil(F.col("start") / WORD).alias("start"), F.floor(F.col("stop") / WORD).alias("stop")
    spans = repeated_spans(docs, WORD * words, _word_codes).select("doc_id", start, stop)
    return spans.where(F.col("stop") - F.col("start") >= words)


def passage_words(docs: DataFrame, words: int = PASSAGE) -> DataFrame:
    """How many words of a document are in runs of ``words`` words that also start anywhere else:
    (doc_id, passage_words), only for documents with such runs."""
    spans = repeated_runs(docs, words).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    none = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("words"))
    total = F.aggregate("spans", none, lambda so_far, span: F.struct(
        F.greatest(so_far["seen"], span["stop"]).alias("seen"),
        (so_far["words"] + F.greatest(span["stop"] - F.greatest(so_far["seen"], span["start"]), F.lit(0))).alias("words"),
    ))
    return spans.select("doc_id", total["words"].alias("passage_words"))


def without_repeats(
    docs: DataFrame, length: int = LENGTH, words: int | None = None, as_text: bool = False
) -> DataFrame:
    """Every document without the bytes that repeat.

    ``docs`` needs doc_id (a whole number, unique) and text; other columns are ignored.  A byte
    goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same
    document or another, as the texts are given.  With ``words``, so do runs of that many words,
    however short.  Returns doc_id, n_bytes, removed (merged spans of bytes, start and stop) and
    kept (the other bytes, joined; with ``as_text`` a string, for which characters that a cut went
    through are left out).  Null counts as empty; texts shorter than ``length``, and
    than ``words``, stay whole; a document given twice loses all."""
    found = repeated_spans(docs, length).withColumn("in_words", F.lit(False))
    if words:
        found = found.union(repeated_runs(docs, words).withColumn("in_words", F.lit(True)))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "in_words")).alias("spans"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        rows = []
        for begin, end, own in zip(offsets, offsets[1:], spans.to_pylist()):
            places = [(s["start"], s["stop"]) for s in own or [] if not s["in_words"]]
            if len(places) < len(own or []):
                starts, ends, _ = word_bounds(data[begin:end], np.array([0, end - begin]))
                places += [(int(starts[s["start"]]), int(ends[s["stop"] - 1])) for s in own if s["in_words"]]
            merged: list[dict] = []
            for start, stop in sorted(places):
                if merged and start <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], stop)
                else:
                    merged.append({"start": start, "stop": stop})
            edges = [0, *(e for s in merged for e in (s["start"], s["stop"])), int(end - begin)]
            kept = b"".join(data[begin + a : begin + b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"n_bytes": int(end - begin), "removed": merged, "kept": kept.decode("utf-8", "ignore") if as_text else kept})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.string() if as_text else pa.binary())]))

    cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    kind = "string" if as_text else "binary"
    udf = F.arrow_udf(cut, f"n_bytes long, removed array<struct<start: long, stop: long>>, kept {kind}")
    udf = udf.asNondeterministic()  # else a filter on the result would cut all texts a second time
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", udf("text", "spans").alias("found")).select("doc_id", "found.*")
