"""Shards of nearly equal size from sampled range splitters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwise.llm.tables import keep, texts_of

#: Ranges sorted by one task each: at least so many per shard, and no more rows in one than this.
RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 500_000
#: Size-weighted samples drawn for each range.
SAMPLES_PER_RANGE = 20


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot.

    Rows are ordered by a hash of doc_id.  A size-weighted sample of these keys
    gives quantile splitters; each range is sorted on its own and its bytes are
    summed, so the place of every row in the whole order is known.  A range that
    a shard border falls into is cut at that row: shard sizes differ by about one
    document.  Slots number a shard's rows from 0.  Rows without doc_id are left
    out; repeated rows each get a slot.
    """
    rows = texts_of(docs).select("doc_id", (F.octet_length("text").cast("long") + 8).alias("size"),
                                 F.crc32("text").alias("text_crc32"), F.xxhash64("doc_id").alias("key"))
    rows = keep(rows, "sizes")
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(n / ROWS_PER_RANGE))
    share = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total or 0, 1))
    sample = np.sort(np.array([r.key for r in rows.where(F.rand(7) < share).select("key").collect()], dtype=np.int64))
    splitters = np.unique(sample[::SAMPLES_PER_RANGE])

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    ranged = rows.withColumn("range", range_of("key"))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    sums = sorted(sums, key=lambda r: r["range"])
    starts, at = [], (0, 0)
    for r in sums:
        starts.append((r["range"], *at))
        at = at[0] + r["bytes"], at[1] + r["rows"]
    # One row for each splitter: as many as ranges, never more.
    starts = F.broadcast(docs.sparkSession.createDataFrame(starts, "range int, bytes_before long, rows_before long"))
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32")
    placed = ranged.join(starts, "range").select(
        "doc_id", "size", "text_crc32",
        (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("at"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("rank"))
    middle = (F.col("at") + F.col("size") / 2) * shards / F.lit(max(total or 0, 1))
    placed = keep(placed.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int")), "placed")
    firsts = F.broadcast(placed.groupBy("shard").agg(F.min("rank").alias("first")))
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write ``docs`` to ``path`` in one folder for each shard of ``shard_by_bytes``; doc_id must be unique."""
    shard = shard_by_bytes(docs, shards).select("doc_id", "shard")
    docs.join(shard, "doc_id").repartition(shards, "shard").write.partitionBy("shard").parquet(path)
