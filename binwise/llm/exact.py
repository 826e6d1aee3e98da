"""Exact copies of documents, found by sorting the corpus by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwise.llm.tables import keep

#: Equal texts are sorted in so many separate runs, so that no task holds all copies of one text.
RUNS = 64
#: Ranges are cut by so many characters, so that the sampled splitters stay small.
SPLITTER_CHARACTERS = 64


def content_sorted(docs: DataFrame) -> DataFrame:
    """``docs`` with __text (white space runs as one space), __start, __sha and __place, its place among equal neighbours.

    Spark samples splitters of the start of the normalised text, deals the rows out by range
    and sorts each range on disk if need be.  Equal texts then lie side by side;
    the window compares whole neighbours and numbers them by doc_id.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.where(F.col("doc_id").isNotNull()).withColumns(
        {"__text": text, "__run": F.pmod(F.hash("doc_id"), F.lit(RUNS))}).withColumn(
        "__start", F.substring("__text", 1, SPLITTER_CHARACTERS))
    neighbours = Window.partitionBy("__start", "__run", "__text").orderBy("doc_id")
    return rows.repartitionByRange("__start", "__run").withColumns(
        {"__place": F.row_number().over(neighbours), "__sha": F.sha2("__text", 256)})


def sorted_runs(docs: DataFrame) -> DataFrame:
    """doc_id, __sha, __place and __size, the number of equal neighbours, of every document."""
    run = Window.partitionBy("__start", "__run", "__text").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return content_sorted(docs.select("doc_id", "text")).withColumn("__size", F.count("*").over(run)).select(
        "doc_id", "__sha", "__place", "__size")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are after each run of white space became one
    space; null counts as empty.  The smallest doc_id of equal texts stays, once
    if its row is repeated.  Rows without doc_id are left out.
    """
    rows = keep(sorted_runs(docs), "sorted")
    # The first of equal neighbours has their smallest doc_id and stands for all of them.
    groups = rows.where("__place = 1").groupBy("__sha").agg(F.min("doc_id").alias("keep_id"), F.sum("__size").alias("group_size"))
    return rows.join(groups, "__sha").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("doc_id") == F.col("keep_id")) & (F.col("__place") == 1)).alias("kept"),
        F.col("__sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    firsts = keep(content_sorted(docs).where("__place = 1").drop("__start", "__text", "__run", "__place"), "firsts")
    best = firsts.groupBy(F.col("__sha").alias("__key")).agg(F.min("doc_id").alias("__keep"))
    return firsts.join(best, (F.col("__sha") == F.col("__key")) & (F.col("doc_id") == F.col("__keep"))).select(*docs.columns)
