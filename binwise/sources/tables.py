"""Readers for the input tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binwise.sources.schemas import TABLES

#: CSV layout of exported and scanned tables: a header row, microsecond timestamps, text
#: kept as it is (outer spaces, quotes, line breaks) and nulls as \N, apart from empty text.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               # Text may hold line breaks, so one task reads a whole file: files stay small.
               "maxRecordsPerFile": "500000"}


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.<fmt>`` with its declared schema."""
    schema = TABLES[name]
    reader = spark.read.schema(schema)
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).telemetry``."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name, self.fmt)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)
