"""Corpus jobs over a folder of tables: each reads whole tables and returns one compact row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.llm import bpe, credentials, exact, jaccard, lines, packing, periodic, personal, phrases, quality, sharding, toxicity, vectors
from binwise.llm.tables import read_table


def find_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and how many are live or copied examples."""
    return credentials.scan_secrets(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is worth training on."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines repeat an earlier line of the corpus, nearly or exactly."""
    return lines.similar_lines(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and its toxic passages."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), with_ids=False).drop("ids")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies up to white space."""
    return exact.exact_copies(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs of a repeated word sequence, its strongest run, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic.periodic_runs(docs).withColumn("best", periodic.strongest_run())
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(listed, lambda r: F.concat(r, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together more than apart."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of the spans with a form of their own, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal.personal_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *[of_kind(kind) for kind in personal.KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != personal.BY_CONTEXT)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), of_kind(personal.BY_CONTEXT))
