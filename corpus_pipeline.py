"""A training corpus from raw documents, in five stages.

Each stage is a function of the session, the documents left by the stage before and the
folder of the tables.  Its result is stored as Parquet and read again by the next one, so a
lost executor costs no earlier stage.  All stages but the last keep the documents' columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import byte_bpe, language, mixing, queries, repeats, shingle_join
from tallyframe.session import work_dir

#: Probability of the likeliest language below which a document is in none of them.
SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or of doubtful language go."""
    model = language.fit_sample(docs.select("doc_id", "text", "lang"))
    found = language.identify(docs, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    groups = shingle_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi")


def own_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that also occur elsewhere; emptied ones go.

    Passages are looked for by words, and by bytes where words are long or not set apart by spaces."""
    found = repeats.without_repeats(docs, words=repeats.PASSAGE, as_text=True).where("size(removed) > 0")
    rest = found.select("doc_id", F.col("kept").alias("_rest"))
    joined = docs.join(rest, "doc_id", "left")
    left = joined.where("_rest IS NULL OR _rest <> ''").withColumn("text", F.coalesce("_rest", "text"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions; documents taken more than once are repeated."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, queries.vocabulary(), queries.SPLIT_PATTERN)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("repeated passages", own_text),
    ("source mixing", mixed),
    ("tokenisation", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
