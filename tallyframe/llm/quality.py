"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad text.  A text
that resembles the good ones compresses better with their dictionary.  The normalised
difference of the two sizes is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import prepare
from tallyframe.llm.labelled import bounded_sample

#: A long text is compressed in stretches of about this many bytes, so that the
#: dictionaries, and not the text's own beginning, decide its whole length.
STRETCH = 512
#: Bytes of typical good text that every text is taken to have besides its own, so that
#: very short ones are judged by little evidence only.
PAD = 60
DICTIONARY_BYTES = 112_640
#: Texts that share a dictionary's bytes.
DICTIONARY_TEXTS = 400
LEVEL = 6


class Compressors:
    """The two dictionaries, ready for use in one process."""

    def __init__(self, good: bytes, bad: bytes, typical: float = 0.0):
        self.typical = typical
        self._compress = []
        for raw in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self._compress.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False
            ).compress)

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, as a share of the text.

        Dividing by the text's length, not by its compressed size, tells prose from
        repetition, which is tiny with either dictionary."""
        data = (text or "").encode("utf-8", "replace")
        count = max(1, round(len(data) / STRETCH))
        cuts = [len(data) * i // count for i in range(count + 1)]
        good, bad = (sum(len(compress(data[a:b])) for a, b in zip(cuts, cuts[1:])) for compress in self._compress)
        return (bad - good + PAD * self.typical) / (len(data) + PAD)


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    typical: float
    slope: float
    middle: float


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through the points, by Newton's method."""
    scale = x.std() or 1.0
    points = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        slope = points.T @ (p - y) + 0.01 * w
        curve = (points * (p * (1 - p))[:, None]).T @ points + 0.01 * np.eye(2)
        w = w - np.linalg.solve(curve, slope)
    return float(w[0] / scale), float(w[1])


def _dictionary(texts: list[str]) -> bytes:
    """Dictionary content: a stretch from a random place in each of many texts, which are
    spread evenly over all, as neighbours often come from the same source."""
    count = min(len(texts), DICTIONARY_TEXTS)
    chosen = [texts[len(texts) * i // count].encode("utf-8", "replace") for i in range(count)]
    length = DICTIONARY_BYTES // max(1, len(chosen))
    places = np.random.default_rng(1).random(len(chosen))
    stretches = [t[(a := int(p * max(0, len(t) - length))) : a + length] for t, p in zip(chosen, places)]
    return b"\n".join(stretches) or b"\n" * 8


def fit(rows: list[tuple[str, int]], good_share: float | None = None) -> QualityModel:
    """A model from (text, quality) rows, quality 1 being good: the even rows of each kind
    build its dictionary, the odd ones calibrate the score.  ``good_share`` is the share of
    good texts among all, where the rows don't show it."""
    kinds = [[text for text, quality in rows if quality == kind] for kind in (1, 0)]
    good, bad = (_dictionary(texts[::2]) for texts in kinds)
    compressors = Compressors(good, bad)
    typical = float(np.mean([compressors.difference(t) for t in kinds[0][1::2]] or [0.0]))
    compressors = Compressors(good, bad, typical)
    held = [(compressors.difference(t), kind) for kind, texts in ((1, kinds[0]), (0, kinds[1])) for t in texts[1::2]]
    if not kinds[0] or not kinds[1] or len({kind for _, kind in held}) < 2:
        return QualityModel(good, bad, typical, 0.0, 20.0 if kinds[0] or not kinds[1] else -20.0)
    x, y = np.array(held).T
    slope, middle = _calibrated(x, y)
    if good_share:
        middle += np.log(good_share / (1 - good_share)) - np.log(y.mean() / (1 - y.mean()))
    return QualityModel(good, bad, typical, slope, float(middle))


def fit_sample(labelled: DataFrame, per_label: int = 3000) -> QualityModel:
    """Fit on at most about ``per_label`` good and as many bad documents of ``labelled``
    (doc_id, text, quality); the share of good ones comes from all of them."""
    share = labelled.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return fit(bounded_sample(labelled, "quality", per_label), share if share and share < 1 else None)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score, the probability that the text is good, to ``docs``.

    ``docs`` needs text; a column named score is replaced, others are kept.  Null and
    empty texts get that of typical good text.  Whole texts are read, in stretches."""
    spark = docs.sparkSession
    prepare(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(model.good, model.bad, model.typical)
        for texts in batches:
            found = np.array([compressors.difference(t.as_py()) for t in texts], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * found + model.middle, -30, 30))))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.drop("score").withColumn("score", F.arrow_udf(run, "double")("text"))
