"""Logs on disk, partitioned by UTC date, that take repeated deliveries without repeating rows.

A log folder holds versions.  Appending adds files to the current version; replacing
writes the next one, so a reader of the old version is never disturbed and nothing is
deleted.  A version counts once it is completely written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_DATE = "log_date"


def current_version(spark: SparkSession, log: str) -> int:
    """Number of the newest complete version below ``log``, 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=0)


def _write(rows: DataFrame, path: str) -> None:
    # Rebalancing gives each date few files, and a large date several tasks.
    rows.hint("rebalance", LOG_DATE).write.mode("append").partitionBy(LOG_DATE).parquet(path)


def dated(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Each ``key`` once, with the UTC date of ``time`` (null if that is null)."""
    return rows.dropDuplicates([key]).withColumn(LOG_DATE, F.to_date(time))


def read_log(spark: SparkSession, log: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The rows of the current (or given) version, with ``log_date``; no rows if there is no version."""
    schema = T.StructType([*schema.fields, T.StructField(LOG_DATE, T.DateType())])
    version = version or current_version(spark, log)
    return spark.read.schema(schema).parquet(f"{log}/version={version}") if version else spark.createDataFrame([], schema)


def replace_log(rows: DataFrame, log: str, key: str, time: str) -> None:
    """Make ``rows`` the next version of the log."""
    _write(dated(rows, key, time), f"{log}/version={current_version(rows.sparkSession, log) + 1}")


def write_snapshot(rows: DataFrame, folder: str) -> None:
    """Make ``rows`` the next version of a table that is kept whole, such as a register."""
    rows.write.parquet(f"{folder}/version={current_version(rows.sparkSession, folder) + 1}")


def missing_rows(rows: DataFrame, log: str, key: str, time: str, version: int | None = None) -> DataFrame:
    """Rows whose ``key`` the log lacks.

    Rows of one key are copies and share their date, so only the dates of ``rows`` are read.
    """
    new = dated(rows, key, time)
    # One value for each day of the delivery.
    dates = [r[0] for r in new.select(LOG_DATE).distinct().collect()]
    touched = F.col(LOG_DATE).isin([d for d in dates if d is not None]) | (F.col(LOG_DATE).isNull() if None in dates else F.lit(False))
    return new.join(read_log(rows.sparkSession, log, rows.schema, version).where(touched).select(key), key, "left_anti").select(
        *rows.columns, LOG_DATE)


def append_to_log(rows: DataFrame, log: str, key: str, time: str) -> None:
    """Add the rows whose ``key`` the log lacks; late ones land on their own date.  Starts the log if needed."""
    version = current_version(rows.sparkSession, log)
    if not version:
        return replace_log(rows, log, key, time)
    new = missing_rows(rows, log, key, time)
    if not new.isEmpty():
        _write(new, f"{log}/version={version}")
