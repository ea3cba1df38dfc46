"""Scanning documents for licence texts.

Templates are cut into runs of words, of which winnowing keeps a few as fingerprints in
an inverted index.  A document's runs are looked up there; hits on nearby diagonals make
a candidate, which a banded local alignment confirms, with the words it matched and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.arrays import blocks, ngram_hashes, prefix_hashes, prepare, segment_hashes, utf8, word_bounds
from tallyframe.llm.license_texts import TEMPLATES

#: Words of a fingerprint, and fingerprints in a row of which winnowing keeps the least.
RUN, WINDOW = 3, 3
#: Words by which an alignment may leave its diagonal, to either side.
BAND = 8

#: Letters lower-cased, ASCII punctuation and controls as spaces.
_PLAIN = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)] + [*range(128, 256)], np.uint8)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    plain = _PLAIN[data]
    starts, ends, first = word_bounds(plain, offsets)
    return segment_hashes(prefix_hashes(plain), starts, ends), starts, ends, first


class Index:
    """Templates and the inverted index of their fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names, self.words = [], []
        entries = set()
        for number, (name, text) in enumerate(templates):
            data = np.frombuffer(text.encode(), np.uint8)
            words = _words(data, np.array([0, len(data)]))[0]
            self.names.append(name)
            self.words.append(words.tolist())
            runs = ngram_hashes(words, RUN)
            for i in range(max(1, len(runs) - WINDOW + 1)):
                window = runs[i : i + WINDOW]
                if len(window):
                    at = i + int(window.argmin())
                    entries.add((int(runs[at]), number, at))
        table = sorted(entries)
        self.hashes = np.array([e[0] for e in table], np.uint64)
        self.entries = [e[1:] for e in table]

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[int, int]]:
        """(template, place in the text where it would start), one for each group of hits."""
        left, right = (np.searchsorted(self.hashes, runs, side) for side in ("left", "right"))
        open_: dict[int, tuple[int, int]] = {}
        for at in np.flatnonzero(right > left):
            for template, place in self.entries[left[at] : right[at]]:
                start = int(at) - place
                last = open_.get(template)
                if last is None or abs(last[0] - start) > BAND or at - last[1] > len(self.words[template]):
                    yield template, start
                    last = (start, at)
                open_[template] = (last[0], int(at))


def align(text: list[int | None], template: list[int], start: int) -> tuple[int, int, int, int]:
    """Best local alignment near the diagonal on which the template begins at ``start``:
    its score, matched words, and first and last word of the text (exclusive).

    A matched word counts 2, a gap or mismatch -1.  No alignment crosses a word that is None."""
    best = (0, 0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i - BAND), min(len(text), start + i + BAND + 1)):
            if text[j] is None:
                continue
            score, matched, begin = above.get(j - 1, (0, 0, j))
            cell = (score + 2, matched + 1, begin) if text[j] == word else (score - 1, matched, begin)
            for other in (above.get(j), row.get(j - 1)):
                if other and other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, other[1], other[2])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = (cell[0], cell[1], cell[2], j + 1)
        above = row
    return best


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_coverage: float = 0.6
) -> DataFrame:
    """Licence texts in every document: one row for each found.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id, license,
    coverage (share of the template's words matched, at least ``min_coverage``), matched
    (words), start and stop (bytes of the UTF-8 text).  Of matches that overlap, the one
    with most matched words stays, then the fuller one.  Null, empty and unrelated texts
    have no row; repeated rows are each reported.  The index is as small as the templates."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)
        for batch in batches:
            found: list[tuple] = []
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("doc_id")
            for a, b in blocks(offsets):
                part = offsets[a : b + 1]
                words, starts, ends, first = _words(data[part[0] : part[-1]], part - part[0])
                hit = np.isin(ngram_hashes(words, RUN), index.hashes)
                places = np.unique(np.searchsorted(first, np.flatnonzero(hit), "right") - 1)
                for d in places:
                    own = slice(first[d], first[d + 1])
                    spans = matches(words[own], index, min_coverage)
                    shift = part[d] - part[0]
                    for name, coverage, matched, i, j in spans:
                        found.append((ids[a + int(d)].as_py(), name, coverage, matched,
                                      int(starts[own][i] - shift), int(ends[own][j - 1] - shift)))
            if found:
                columns = [pa.array(c) for c in zip(*found)]
                columns[0] = columns[0].cast(ids.type)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "coverage", "matched", "start", "stop"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, matched long, start long, stop long"
    )


def matches(words: np.ndarray, index: Index, min_coverage: float) -> list[tuple[str, float, int, int, int]]:
    """Licence texts among a document's words: name, coverage, matched words, first and last word."""
    text, found = words.tolist(), set()
    for template, start in index.candidates(ngram_hashes(words, RUN)):
        wanted = index.words[template]
        left = text
        while True:  # a short notice may stand in the band more than once
            _, matched, i, j = align(left, wanted, start)
            if not matched or matched < min_coverage * len(wanted):
                break
            found.add((matched, matched / len(wanted), index.names[template], i, j))
            left = [*left[:i], *[None] * (j - i), *left[j:]]
    kept: list[tuple] = []
    taken = np.zeros(len(text) + 1, bool)
    for matched, coverage, name, i, j in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        if not taken[i:j].any():
            taken[i:j] = True
            kept.append((name, coverage, matched, i, j))
    return sorted(kept, key=lambda k: k[3])
