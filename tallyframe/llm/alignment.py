"""Aligning the tokens of two vocabularies over the same texts.

Two tokens overlap when they share a byte.  Tokens connected by overlaps form a group; groups
meet where tokens of both kinds end.  They are found by pointer jumping: every token points to
the overlapping token that reaches farthest to the right, and all pointers are replaced by
their targets' pointers until none changes.  Each group is then labelled by its last token.

Both vocabularies start a new token at each space after another character, so stretches up to
such a space are aligned by themselves, and once for all their occurrences that a task remembers.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.arrays import in_parts, prepare
from tallyframe.session import work_dir

#: A linked pair of ids is common if it makes up more than one in so many of the documents'
#: links.  There are fewer common pairs than this, so a table of them can be broadcast.
COMMON = 100_000
#: Documents aligned at once, and stretches that a task remembers.
ROWS, KEPT = 500, 300_000

_at_spaces = re.compile(r"(?<=\S)(?= )").split


class ByteTokens:
    """Encodes stretches by a table of byte tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import tiktoken

        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        unused = {"<|unused|>": len(self.tokens)}  # never looked for, but the library wants one
        self._encoder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens=unused)

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [self._encoder.encode_ordinary(s) for s in stretches]


class PieceTokens:
    """Encodes stretches that start with a space by a model of word pieces."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._encoder.id_to_piece(i) for i in range(self._encoder.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("The model has pieces with a space after another character.")
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._encoder.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]

    def encode(self, stretches: list[str]) -> list[list[int]]:
        """The library puts a space before each text, but not before an empty one."""
        found = self._encoder.encode([s[1:] for s in stretches], num_threads=1)
        return [ids or [self._encoder.piece_to_id("▁")] for ids in found]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, counts.sum()), counts


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either kind the last B token of its group.

    Both kinds cover the same bytes without gaps; tokens are given by where they end."""
    shift = len(a_ends)
    # The token of the other kind that holds this one's last byte reaches farthest to the right.
    a_next = np.searchsorted(b_ends, a_ends) + shift
    over = np.searchsorted(a_ends, b_ends)
    b_next = np.where(a_ends[over] > b_ends, over, np.arange(len(b_ends)) + shift)
    pointers = np.concatenate([a_next, b_next])
    while True:
        farther = pointers[pointers]
        if np.array_equal(farther, pointers):
            return pointers[:shift] - shift, pointers[shift:] - shift
        pointers = farther


def _groups_text(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> list[str]:
    """Each group's ids as text: those of the first kind, a bar, those of the second."""
    texts = []
    a_cuts, b_cuts = (np.flatnonzero(np.diff(g, append=-1)) + 1 for g in (a_group, b_group))
    a_ids, b_ids = list(map(str, a.tolist())), list(map(str, b.tolist()))
    i = j = 0
    for k, m in zip(a_cuts.tolist(), b_cuts.tolist()):
        texts.append(f"{a_ids[i]}|{b_ids[j]}" if k - i == m - j == 1 else f"{','.join(a_ids[i:k])}|{','.join(b_ids[j:m])}")
        i, j = k, m
    return texts


def _members(ends: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of the chosen lists' members, where lists of ``counts`` members lie in a row."""
    sizes = counts[chosen]
    until = np.cumsum(sizes)
    return np.repeat(ends[chosen] - until, sizes) + np.arange(until[-1] if len(until) else 0)


def _links(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, width: int):
    """Distinct id pairs of each group, with how often they occur in it, and their groups."""
    (a_keys, a_times), (b_keys, b_times) = (
        np.unique(group * width + ids, return_counts=True) for ids, group in ((a, a_group), (b, b_group))
    )
    labels = np.unique(b_group)
    per_group = np.bincount(np.searchsorted(labels, b_keys // width), minlength=len(labels))
    group = np.searchsorted(labels, a_keys // width)
    partner = _members(np.cumsum(per_group), per_group, group)
    times = np.repeat(a_times, per_group[group]) * b_times[partner]
    pairs = np.repeat(a_keys % width, per_group[group]) * width + b_keys[partner] % width
    return pairs, times, np.repeat(labels[group], per_group[group])


class Aligner:
    """Aligns texts and remembers the stretches it has seen, up to :data:`KEPT`."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.first, self.second = first, second
        self.width = max(len(first.tokens), len(second.tokens))
        self._sizes = [np.fromiter(map(len, t.tokens), np.int64, len(t.tokens)) for t in (first, second)]
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._written: list[str] = []
        #: Of each stretch: tokens of both kinds, groups, links, and whether its tokens spell it.
        self._figures = np.zeros((5, 0), np.int64)
        self._pairs, self._times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Align stretches not seen before."""
        n = len(stretches)
        lists = [kind.encode(stretches) for kind in (self.first, self.second)]
        spelled = [[b"".join(map(kind.tokens.__getitem__, ids)) for ids in x] for kind, x in zip((self.first, self.second), lists)]
        faithful = np.fromiter((x == y == s.encode() for s, x, y in zip(stretches, *spelled)), bool, n)
        for i in np.flatnonzero(~faithful):
            lists[0][i] = lists[1][i] = []
        (a, a_counts), (b, b_counts) = map(_flat, lists)
        a_group, b_group = last_tokens(np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]))
        stretch_of = np.repeat(np.arange(n), b_counts)  # of each B token
        groups = np.bincount(stretch_of[np.unique(b_group)], minlength=n)
        texts, ends = _groups_text(a, b, a_group, b_group), np.cumsum(groups).tolist()
        self._written += [";".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        pairs, times, label = _links(a, b, a_group, b_group, self.width)
        links = np.bincount(stretch_of[label], minlength=n)
        self._figures = np.hstack([self._figures, [a_counts, b_counts, groups, links, faithful]])
        self._pairs, self._times = np.append(self._pairs, pairs), np.append(self._times, times)

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Counts, the groups' digest and the links of each text; see :func:`align_documents`."""
        if len(self._places) > KEPT:
            self._forget()
        places, before = self._places, len(self._places)
        found = [[places.setdefault(s, len(places)) for s in _at_spaces(" " + t)] if t else [] for t in texts]
        if len(places) > before:
            self._learn(list(itertools.islice(places, before, None)))
        link_counts, link_ends = self._figures[3], np.cumsum(self._figures[3])
        out: dict[str, list] = {name: [] for name in ("n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times")}
        for stretches in found:
            chosen = np.array(stretches, np.int64)
            figures = self._figures[:, chosen]
            if not stretches or not figures[4].all():
                values = (0, 0, 0, "", [], [])
            else:
                at = _members(link_ends, link_counts, chosen)
                pairs, where = np.unique(self._pairs[at], return_inverse=True)
                times = np.bincount(where, self._times[at]).astype(np.int64)
                text = ";".join(map(self._written.__getitem__, stretches))
                values = (*figures[:3].sum(axis=1), hashlib.sha256(text.encode()).hexdigest(), pairs, times)
            for name, value in zip(out, values):
                out[name].append(value)
        return out


def align_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str, model: bytes) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a word-piece model (B) in every text.

    ``docs`` needs doc_id and text; other columns are ignored.  Both encode the text after one
    space.  Tokens of A and B are linked where they occur in the same group, and a pair of ids
    counts the documents in which it is linked.  Returns a row for each document: doc_id, n_a
    and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their A id;
    ties included), count_sum (over links) and groups_sha256 (of all groups in order, written as
    ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that B's tokens don't spell exactly, have zeros and an empty
    digest.  Repeated rows give a row and count each; an empty table gives an empty result."""
    aligned, counts = _aligned(docs, ranks, pattern, model)
    total = aligned.agg(F.sum(F.size("pairs"))).first()[0] or 0
    common = F.col("documents") * COMMON > total
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    links = links.withColumnRenamed("pairs", "pair")
    seen = links.join(F.broadcast(counts.where(common)), "pair", "left")
    rare = seen.where("documents is null").select("row", "pair", "times").join(counts.where(~common), "pair")
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    ]
    parts = [part.groupBy("row").agg(*sums) for part in (seen.where("documents is not null"), rare)]
    scored = parts[0].unionByName(parts[1]).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda n, t: n + t)
    return aligned.withColumn("n_links", n_links).drop("pairs", "times").join(scored, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )


def id_pairs(docs: DataFrame, ranks: dict[bytes, int], pattern: str, model: bytes) -> DataFrame:
    """The dictionary between both vocabularies: a_id, b_id, the number of documents that link
    them, and whether no other B id is linked to the A id in more."""
    _, counts = _aligned(docs, ranks, pattern, model)
    return counts.select("a_id", (F.col("pair") - F.col("a_id") * F.col("width")).alias("b_id"), "documents", "best")


def _aligned(docs: DataFrame, ranks: dict[bytes, int], pattern: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Each document's own figures and links, and the documents of each linked pair; both stored."""
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(shared.value[0], pattern), PieceTokens(shared.value[1]))
        row = TaskContext.get().partitionId() << 40
        for batch in in_parts(batches, ROWS):
            found = aligner.align(batch.column("text").to_pylist())
            types = {"groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
            columns = {name: pa.array(values, types.get(name, pa.int64())) for name, values in found.items()}
            rows = pa.array(np.arange(row, row + batch.num_rows))
            widths = pa.array(np.full(batch.num_rows, aligner.width))
            row += batch.num_rows
            yield pa.RecordBatch.from_pydict({"row": rows, "width": widths, "doc_id": batch.column("doc_id"), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    folder = work_dir(spark, "alignment")
    docs.select("doc_id", "text").mapInArrow(
        run,
        f"row long, width long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "pairs array<long>, times array<long>",
    ).write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    pairs = aligned.select("width", F.explode("pairs").alias("pair"))
    counts = pairs.groupBy("pair", "width").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("a_id", F.floor(F.col("pair") / F.col("width")))
    highest = F.max("documents").over(Window.partitionBy("a_id"))  # at most one row for each B id
    counts.withColumn("best", F.col("documents") == highest).write.parquet(f"{folder}/pairs")
    return aligned.drop("width"), spark.read.parquet(f"{folder}/pairs")
