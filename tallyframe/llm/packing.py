"""Packing token sequences into training windows by the sum-of-squares rule.

Documents arrive one after the other.  Each is placed into the fill level for which the
squared numbers of partially filled windows, summed over all levels, end up smallest.
That keeps windows of many different levels at hand, so that most documents find one
they fill exactly.  The numbers are kept in an array with a place for each level.

Every task packs its own part of the table, so no document is shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import in_parts, prepare

#: Partially filled windows that a task keeps at most; with more, all are filled up.
OPEN_WINDOWS = 4096

#: A stretch of a document: its row and length in tokens, where the stretch starts, and its ids.
Piece = tuple[object, int, int, np.ndarray]


class Packer:
    """Windows of ``size`` tokens.  ``closed`` holds those that are done, as lists of pieces."""

    def __init__(self, size: int):
        self.size = size
        self.closed: list[list[Piece]] = []
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self._counts = np.zeros(size + 1, np.int64)

    def _level(self, length: int) -> int:
        """The level a piece is best added to; 0 for a new window."""
        counts = self._counts
        last = self.size - length
        # Half the change of the sum of squares, where a window moves up by ``length``.
        change = counts[length:] - counts[: last + 1] + 1.0
        change[0] -= 0.5  # no window leaves level 0, and none stays at the top
        change[last] -= 0.5
        change[1:][counts[1 : last + 1] == 0] = np.inf
        return last - int(change[::-1].argmin())  # the fullest of equally good levels

    def add(self, row: object, ids: np.ndarray) -> None:
        """Place a document.  What fills whole windows is cut off first."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.closed.append([(row, len(ids), start, ids[start : start + self.size])])
        length = len(ids) - whole
        if not length:
            return
        level = self._level(length)
        window = self._open[level].pop() if level else []
        window.append((row, len(ids), whole, ids[whole:].copy()))
        self._counts[level] -= level > 0
        if level + length == self.size:
            self.closed.append(window)
            return
        self._open[level + length].append(window)
        self._counts[level + length] += 1
        if self._counts.sum() > OPEN_WINDOWS:
            self.finish()

    def finish(self) -> None:
        """Fill the fullest windows from the emptiest, cutting documents where needed.
        What is left in the end goes into windows whose lengths are powers of two."""
        left = deque(window for level in sorted(self._open) for window in self._open[level])
        self._open.clear()
        self._counts[:] = 0
        while len(left) > 1:
            window = left.pop()
            room = self.size - sum(len(piece[3]) for piece in window)
            while room and left:
                room -= _move(left[0], window, room)
                if not left[0]:
                    left.popleft()
            if room:
                left.append(window)
                break
            self.closed.append(window)
        rest = left.pop() if left else []
        while rest:
            room = 1 << (sum(len(piece[3]) for piece in rest).bit_length() - 1)
            window = []
            while room:
                room -= _move(rest, window, room)
            self.closed.append(window)


def _move(source: list[Piece], target: list[Piece], room: int) -> int:
    """Move the end of the last piece, ``room`` tokens at most; returns how many."""
    row, total, start, ids = source.pop()
    kept = max(0, len(ids) - room)
    if kept:
        source.append((row, total, start, ids[:kept]))
    target.append((row, total, start + kept, ids[kept:]))
    return len(ids) - kept


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str, end: int, size: int = 2048, with_ids: bool = True
) -> DataFrame:
    """Encode every text, add the id ``end`` and pack all into sequences of at most ``size`` ids.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns a row for each piece:
    doc_id, start (ids of its document before it), length, ids (if ``with_ids``), ids_crc32 (of
    the ids as little-endian 32-bit numbers), doc_tokens (with the end), sequence_id and offset
    (in the sequence).  Each id is in one piece.  All sequences of a task are full, but for some
    at its end whose lengths are powers of two.

    Null and empty texts consist of the end id alone; repeated rows are packed each; an empty
    table gives an empty result.  Whole texts are encoded, one at a time, whatever their length."""
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        unused = {"<|unused|>": len(shared.value)}  # never looked for, but the library wants one
        encoder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=shared.value, special_tokens=unused)
        packer, first = Packer(size), TaskContext.get().partitionId() << 32

        def done(ids_type: pa.DataType) -> pa.RecordBatch:
            nonlocal first
            out: dict[str, list] = {name: [] for name in columns}
            for window in packer.closed:
                offset = 0
                for row, total, start, ids in window:
                    values = (row, start, len(ids), ids, zlib.crc32(ids), total, first, offset)
                    for name, value in zip(columns, values):
                        out[name].append(value)
                    offset += len(ids)
                first += 1
            packer.closed.clear()
            types = {"doc_id": ids_type, "ids": pa.list_(pa.int32())}
            return pa.RecordBatch.from_pydict(
                {n: pa.array(v, types.get(n, pa.int64())) for n, v in out.items() if with_ids or n != "ids"}
            )

        columns = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        ids_type = None
        for batch in batches:
            ids_type = batch.column("doc_id").type
            for part in in_parts([batch], 200):
                for row, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = encoder.encode_to_numpy(text.as_py() or "", disallowed_special=())
                    packer.add(row, np.append(ids, end).astype("<u4"))
                yield done(ids_type)
        if ids_type is not None:
            packer.finish()
            yield done(ids_type)

    ids = "ids array<int>, " if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind.simpleString()}, start long, length long, {ids}ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves, as sequence_id and ids, from pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
