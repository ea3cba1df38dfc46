"""Mixing a corpus: how many words to take of each source, and from which documents.

Sources get shares of a total by weight, none more than a given multiple of what
it holds.  Every document gets a hash-random key.  Within a source documents are
taken in key order until the source's budget is used up, so the choice is random,
repeatable and exact to the word; a budget above the source's size takes all its
documents once or more and a part of them once again.

A source may hold most of the corpus.  Its documents are spread over key ranges,
so a running total needs only the totals of earlier ranges (one small row each)
and a sort within one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.numbering import number_within
from tallyframe.session import checkpoint_root

BLANKS = r"\x20\x09-\x0D"
#: Key ranges of a source, as a power of two.
RANGE_BITS = 12
#: Rows up to which the table of sources is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D; 0 for null."""
    squeezed = F.regexp_replace(text, f"[{BLANKS}]*+[^{BLANKS}]++[{BLANKS}]*+", "x")
    return F.when(text.rlike(f"[^{BLANKS}]"), F.length(squeezed)).otherwise(0).cast("long")


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.withColumns({"_key": key, "_range": F.shiftrightunsigned(key, 64 - RANGE_BITS)})


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source: ``sizes`` has source and source_size.

    Sources in code-point order, null last, take the ``weights`` in turn.  They
    share ``share`` times all words by weight; a source stops at ``most`` times its
    size and the others share what it leaves, until none is above."""
    placed = number_within(
        sizes.withColumn("_null", F.col("source").isNull()), [], ["_null", "source"], position="_place"
    )
    turn = (F.col("_place") - 1) % len(weights)
    weighted = placed.withColumns({
        "_weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")),
        "_most": F.col("source_size") * float(most),
    }).checkpoint()
    total, weight = weighted.agg(
        F.coalesce(F.sum("source_size"), F.lit(0)) * float(share), F.coalesce(F.sum("_weight"), F.lit(0.0))
    ).first()
    level, full = (total / weight if weight else 0.0), -1
    while True:
        at_most = F.col("_most") <= F.col("_weight") * level
        count, used, weight = weighted.agg(
            F.count_if(at_most), F.sum(F.when(at_most, F.col("_most"))), F.sum(F.when(~at_most, F.col("_weight")))
        ).first()
        if count == full or not weight:
            break
        level, full = (total - (used or 0.0)) / weight, count
    target = F.least(F.col("_most"), F.col("_weight") * F.lit(float(level)))
    return weighted.select("source", "source_size", target.alias("target"))


def _cuts(docs: DataFrame, weights, share, most, seed) -> tuple[DataFrame, DataFrame]:
    """Per document its size and place; per source and key range, what is taken."""
    checkpoint_root(docs.sparkSession)
    sized = _keyed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), seed).checkpoint()
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    return sized, ranges.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_words")


def mixture(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` needs doc_id, text and source; other columns are ignored.  Returns
    doc_id, source, size (words), source_size, target (of the source, in words) and
    taken (words, repeats counted).  A document is taken whole as often as its
    source is repeated; the one at the budget's end gives its first words only.
    Null or blank texts have size 0 and nothing taken; a null source is a source of
    its own; repeated rows each count; an empty table gives an empty result."""
    sized, ranges = _cuts(docs, weights, share, most, seed)
    ranges = ranges.withColumnsRenamed({"source": "_source", "_range": "_slot"})
    placed = sized.join(
        ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_slot"))
    )
    so_far = Window.partitionBy("_source", "_slot").orderBy("_key", "doc_id", "size")
    before = F.col("_before") + F.sum("size").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: a document appears once for
    each time it is taken, the last time perhaps with its first words only.
    ``n_chars``, where present, follows the text.  Documents without words stay out."""
    plan = mixture(docs, **settings).where("taken > 0").select(
        F.col("doc_id").alias("_doc"), F.col("size").alias("_size"), F.col("taken").alias("_taken")
    ).dropDuplicates(["_doc"])
    joined = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_doc")))
    times = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    each = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    parts = F.split("text", f"(?<=[^{BLANKS}])(?=[{BLANKS}])")
    cut = F.array_join(F.slice(parts, F.lit(1), left.cast("int")), "")
    each = each.withColumn("text", F.when(left < F.col("_size"), cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        each = each.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return each.select(*docs.columns)
