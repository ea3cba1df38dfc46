"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by TF-IDF.  The weights are learned
by follow-the-regularised-leader with an elastic-net penalty, which leaves most of
them at zero; a temperature fitted on rows kept apart makes the probabilities
honest.  Prediction adds up one weight row for each n-gram of the whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import blocks, prepare, utf8
from tallyframe.llm.labelled import bounded_sample

UNKNOWN = "und"
ORDERS = (1, 2, 3)
FEATURE_BITS = 18
#: Stretches the mean feature value, so that weights stay near one.
SCALE = 20.0
#: Bytes of text scored at once.  Each takes about a hundred bytes of memory meanwhile.
SCORED_BYTES = 1 << 17


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is none."""
    found = (ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000))
    return np.fromiter(found, np.uint32, 0x110000)


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters (0 for anything else) and each text's offset in them."""
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    return _letters()[points], begins[offsets]


def _features(chars: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """The feature of the n-gram at each character; n-grams that cross texts get the spare one."""
    total = np.zeros(len(chars), np.uint32)
    for i in range(order):
        total = total * np.uint32(0x9E3779B1)
        total[: len(chars) - i] += chars[i:] + np.uint32(order)
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B)
    found = (total >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)
    for i in range(1, order):
        ends = places[1:] - i
        found[ends[ends >= places[:-1]]] = 1 << FEATURE_BITS
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each feature, a weight for each of them; the last row is zero."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A probability for each text and language, and whether the text has a letter."""
        chars, places = _characters(data, offsets)
        lengths = np.diff(places)
        full = np.flatnonzero(lengths)
        logits = np.zeros((len(lengths), len(self.languages)))
        lettered = np.zeros(len(lengths), bool)
        if len(full):
            lettered[full] = np.add.reduceat(chars > 0, places[:-1][full]) > 0
            for order in ORDERS:
                rows = self.weights[_features(chars, places, order)]
                logits[full] += np.add.reduceat(rows, places[:-1][full], axis=0, dtype=np.float64)
            logits[full] *= SCALE / (len(ORDERS) * lengths[full, None] * self.temperature)
        return _softmax(logits), lettered


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _examples(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct features and their shares of all its n-grams."""
    out = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        chars, places = _characters(data, np.array([0, len(data)]))
        found, counts = np.unique(np.concatenate([_features(chars, places, n) for n in ORDERS]), return_counts=True)
        counts = counts[found < 1 << FEATURE_BITS]
        found = found[: len(counts)]
        out.append((found, counts * (SCALE / max(1, len(ORDERS) * len(chars)))))
    return out


def fit(
    rows: list[tuple[str, str]],
    passes: int = 3,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """A model from (text, language) rows; every fifth row serves the temperature only."""
    languages = sorted({language for _, language in rows})
    size = 1 << FEATURE_BITS
    if len(languages) < 2:
        return LanguageModel(languages or [UNKNOWN], np.zeros((size + 1, max(1, len(languages))), np.float32), 1.0)
    examples = _examples([text for text, _ in rows])
    classes = np.array([languages.index(language) for _, language in rows])
    order = np.random.default_rng(7).permutation(len(rows))
    kept, learned = order[::5], np.setdiff1d(order, order[::5])
    found = np.zeros(size)
    for i in learned:
        found[examples[i][0]] += 1
    idf = np.log((1 + len(learned)) / (1 + found))
    weights, z, squares = (np.zeros((size, len(languages))) for _ in range(3))
    shuffled = np.random.default_rng(11)
    for _ in range(passes):
        for i in shuffled.permutation(learned):
            at, shares = examples[i]
            values = shares * idf[at]
            error = _softmax(values @ weights[at])
            error[classes[i]] -= 1
            slope = values[:, None] * error
            before = squares[at]
            after = before + slope**2
            pull = z[at] + slope - (np.sqrt(after) - np.sqrt(before)) / rate * weights[at]
            z[at], squares[at] = pull, after
            shrunk = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)
            weights[at] = -shrunk / ((1 + np.sqrt(after)) / rate + l2)
    weights *= idf[:, None]
    logits = np.array([examples[i][1] @ weights[examples[i][0]] for i in kept])
    # A hundredth of doubt about each label keeps the temperature finite where all are right.
    wanted = np.full(logits.shape, 0.01 / len(languages))
    wanted[np.arange(len(kept)), classes[kept]] += 0.99
    loss = {t: -(wanted * np.log(_softmax(logits / t) + 1e-12)).sum(axis=1).mean() for t in np.geomspace(0.05, 20, 61)}
    return LanguageModel(
        languages, np.vstack([weights, np.zeros((1, len(languages)))]).astype(np.float32), float(min(loss, key=loss.get))
    )


def fit_sample(learnable: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on at most about ``per_language`` documents of each language."""
    return fit(bounded_sample(learnable, "lang", per_language))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (its probability) to doc_id and text's other columns.

    ``docs`` needs text; its other columns are kept, except those two names, which are
    replaced.  A text that is null or has no letter gets ``und`` with score 1; whole
    texts are read, however long.  The model (some megabytes) is broadcast."""
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in batches:
            best, score = np.full(len(texts), len(names) - 1), np.ones(len(texts))
            data, offsets = utf8(texts)
            for a, b in blocks(offsets, SCORED_BYTES):
                part = offsets[a : b + 1]
                found, lettered = model.probabilities(data[part[0] : part[-1]], part - part[0])
                best[a:b] = np.where(lettered, found.argmax(axis=1), len(names) - 1)
                score[a:b] = np.where(lettered, found.max(axis=1), 1.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    predict = F.arrow_udf(_typed(run), "lang_pred string, score double")
    found = docs.drop("lang_pred", "score").withColumn("_found", predict("text"))
    return found.select("*", "_found.*").drop("_found")


def _typed(run):
    """The annotations by which Spark recognises an iterator of Arrow arrays."""
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return run
