"""The text operators applied to the corpus tables, each over its whole table.

Every function takes a session and the folder that holds the tables as Parquet."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    alignment,
    byte_bpe,
    fingerprints,
    language,
    language_model,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    shingle_join,
    whitening,
)
from tallyframe.llm.labelled import fold

#: How the byte-level vocabularies split a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts found in the documents, with how much of each was matched and where."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_sample(docs.where(~held_out).join(labels, "doc_id"))
    scored = quality.score_quality(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, how they survive an edit and how they differ from the next one's."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The ranks in byte_bpe_50k.tiktoken, in a folder that defaults to the variable TOKENIZER_DIR."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return byte_bpe.read_ranks((folder / "byte_bpe_50k.tiktoken").read_bytes().splitlines())


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents by a 50,000-token vocabulary, and the round trip back to text."""
    docs = _table(spark, data_dir, "documents")
    return byte_bpe.encode_documents(docs, vocabulary(tokenizer_dir), SPLIT_PATTERN, with_ids=False)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too, and how
    many of its words are in passages of over 50 words that occur elsewhere, however short."""
    docs = _table(spark, data_dir, "documents")
    found = repeats.without_repeats(docs).join(repeats.passage_words(docs), "doc_id", "left")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.coalesce("passage_words", F.lit(0)).alias("passage_words"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a model learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = language_model.score_documents(docs, fold(F.col("doc_id"), 10) != 0)
    return scored.withColumn("held_out", fold(F.col("doc_id"), 10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles in common."""
    return shingle_join.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_sample(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    return mixing.mixture(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each part of every document lies in sequences of 2,048 tokens; the id 1 ends a document."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, vocabulary(tokenizer_dir), SPLIT_PATTERN, end=1, with_ids=False)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary correspond in every document."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    docs = _table(spark, data_dir, "documents")
    return alignment.align_documents(docs, vocabulary(tokenizer_dir), SPLIT_PATTERN, model.read_bytes())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight main components, scaled to unit variance, a row for each.

    ``deviation`` is null where it doesn't fit in a long."""
    vectors = whitening.usable(_table(spark, data_dir, "embeddings"))
    model = whitening.fit(vectors)
    if model is None:
        parts, rows, error = F.array().cast("array<double>"), 0, 0.0
        found = vectors.select("vec_id", F.lit(None).cast("long").alias("deviation"), parts.alias("whitened"))
    else:
        rows, error = model.rows, whitening.identity_error(vectors, model)
        found = whitening.whiten(vectors, model)
    explained = [float(v / model.total) for v in model.variances] if model else []
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
