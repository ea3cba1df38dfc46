"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring texts can be joined: only tokens near the boundary
change.  A piece of text is encoded by encoding its halves and joining them.  The
join re-encodes a window around the boundary and widens it until it is stable.

Why that is exact: a token sequence is the encoding of its bytes if and only if
each two neighbouring tokens are the encoding of their own bytes.  Merges inside a
token do not depend on its neighbours until a merge crosses a boundary, and the
first merge that does would also happen with the two tokens alone.  So once the
window's outer pairs are stable, the tokens outside it stay as they are.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.arrays import in_parts, prepare

#: Pieces up to this many bytes are merged directly.
LEAF_BYTES = 24
#: Longer windows are merged with a heap.
LONG_BYTES = 100
#: Distinct pieces whose encoding a task remembers.
KEPT_PIECES = 200_000


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class BytePairs:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._stable: dict[tuple[bytes, bytes], bool] = {}

    def _merge(self, piece: bytes) -> list[bytes]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        if len(piece) > LONG_BYTES:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = self.ranks
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                rank = ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """The same, with the pairs in a heap."""
        ranks, size = self.ranks, len(piece)
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(rank, i) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            rank, i = heapq.heappop(pairs)
            j = after[i]
            if parts[i] is None or j == size or ranks.get(parts[i] + parts[j]) != rank:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size:
                    rank = ranks.get(parts[left] + parts[right])
                    if rank is not None:
                        heapq.heappush(pairs, (rank, left))
        return [part for part in parts if part is not None]

    def _is_stable(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their own bytes."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) > KEPT_PIECES:
                self._stable.clear()
            known = self._stable[left, right] = self._merge(left + right) == [left, right]
        return known

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two neighbouring pieces from their encodings."""
        if not left or not right or self._is_stable(left[-1], right[0]):
            return left + right
        i, j = 1, 1
        while True:
            window = self._merge(b"".join(left[len(left) - i :] + right[:j]))
            wider_left = i < len(left) and not self._is_stable(left[-i - 1], window[0])
            wider_right = j < len(right) and not self._is_stable(window[-1], right[j])
            if not wider_left and not wider_right:
                return left[: len(left) - i] + window + right[j:]
            # Twice as wide each time, as a change may run through all tokens.
            i, j = min(len(left), i << wider_left), min(len(right), j << wider_right)

    def _tree(self, piece: bytes, known: dict[bytes, list[bytes]]) -> list[bytes]:
        """Encode the halves and join them; equal parts, as in a run of one character, only once."""
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        if piece not in known:
            half = len(piece) // 2
            known[piece] = self._join(self._tree(piece[:half], known), self._tree(piece[half:], known))
        return known[piece]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        return [self.ranks[token] for token in self._tree(piece, {})]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of ids, joined up a tree of halves for long ones."""
        if len(ids) > 1 << 16:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str, with_ids: bool = True) -> DataFrame:
    """Encode every text, decode the ids again and describe both.

    ``docs`` needs doc_id and text.  Each match of ``pattern`` is encoded by itself,
    without special tokens.  Returns doc_id, n_tokens, ids (if ``with_ids``), ids_sha256
    (of the decimal ids joined by spaces) and decoded_sha256 (of the decoded bytes).
    Null and empty texts have no tokens; equal rows give equal rows.  The ranks are a
    vocabulary file of some megabytes and reach the tasks as a broadcast variable."""
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, pairs = regex.compile(pattern).findall, BytePairs(shared.value)

        class Known(dict):
            """Ids of a piece, encoded when first asked for."""

            def __missing__(self, piece: str) -> tuple[int, ...]:
                ids = tuple(pairs.encode(piece.encode()))
                if len(self) < KEPT_PIECES and len(piece) < 64:
                    self[piece] = ids
                return ids

        known = Known()
        for batch in in_parts(batches, 500):
            out: dict[str, list] = {"n_tokens": [], "ids": [], "ids_sha256": [], "decoded_sha256": []}
            for text in batch.column("text"):
                ids = [i for piece in split(text.as_py() or "") for i in known[piece]]
                out["n_tokens"].append(len(ids))
                if with_ids:
                    out["ids"].append(ids)
                out["ids_sha256"].append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            types = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}
            columns = {k: pa.array(v, types.get(k, pa.string())) for k, v in out.items() if k != "ids" or with_ids}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = "ids array<int>, " if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string"
    )
