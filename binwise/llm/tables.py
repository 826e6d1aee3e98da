"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared checkpoint storage and read it back.

    Later steps then neither repeat the work before them nor depend on the
    executors that did it.  The folders may be deleted when the job is over.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"corpus/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text (null becomes empty) and the columns ``more``; rows without doc_id are left out."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)
