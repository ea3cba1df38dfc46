"""Folds and bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(labelled: DataFrame, label: str, per_label: int, seed: int = 5) -> list[tuple[str, object]]:
    """About ``per_label`` rows of each label as (text, label), all if there are fewer.

    ``labelled`` needs doc_id, text and the label.  The choice depends on a hash of
    doc_id only, so it is repeatable.  Rows without text or label take no part."""
    usable = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, rows in usable.groupBy(label).count().collect():  # a row for each label
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < per_label / rows))
    return [(r[0], r[1]) for r in usable.where(chosen).select("text", label, "doc_id").orderBy("doc_id").collect()]
