"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier learns from at most so many labelled documents, drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(labels: DataFrame, column: str, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, label 0 or 1) of at most ``most`` documents outside the held-out fifth; null labels are skipped."""
    own = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & ~held_out())
    return own.groupBy("doc_id").agg(F.max(column).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
