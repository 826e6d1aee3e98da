"""Structured Streaming versions of ingest, bin state and the collection lifecycle.

All three keep their progress in a checkpoint folder and write through
``foreachBatch``.  Every written row carries the micro-batch id; a batch that
is replayed after a restart finds its rows already present and writes
nothing, so restarts never lose or repeat rows.  Each stream's final table
equals the batch job over the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.functions.numeric import clip
from binwise.operators import operations as op
from binwise.session import folder_exists
from binwise.sources import ingest
from binwise.sources.schemas import DRIVER_EVENTS, TELEMETRY

LOG_SCHEMA = T.StructType([*DRIVER_EVENTS.fields, T.StructField("batch_id", T.LongType())])


def _written(spark: SparkSession, path: str, batch_id: int) -> bool:
    if not folder_exists(spark, path):
        return False
    try:
        return not spark.read.parquet(path).filter(F.col("batch_id") == batch_id).limit(1).isEmpty()
    except AnalysisException:
        return False


def _append_once(df: DataFrame, path: str, batch_id: int, partition: str | None = None) -> None:
    """Append ``df`` tagged with ``batch_id`` unless that batch is already in ``path``."""
    if _written(df.sparkSession, path, batch_id):
        return
    w = df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)



def read_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream table ``name``: a folder ``<folder>/<name>.parquet`` of part files, or that single file."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if folder_exists(spark, path):
        return r.option("recursiveFileLookup", "true").parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(query) -> None:
    """Process everything available now, then stop (a restart resumes from the checkpoint)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ------------------------------------------------------------------ ingest


def start_ingest_telemetry(readings: DataFrame, bins: DataFrame, out: str, checkpoint: str):
    """Start the streaming ingest of readings into ``out/clean`` (partitioned by reading date).

    However late a file arrives, its readings are added once: each batch leaves
    out those that earlier batches wrote, looked up in its own reading dates only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ing = ingest.clean_telemetry(batch, bins)
        clean = ing.clean
        if folder_exists(batch.sparkSession, f"{out}/clean"):
            dates = [r.reading_date for r in clean.select("reading_date").distinct().collect()]
            written = batch.sparkSession.read.parquet(f"{out}/clean").where(F.col("reading_date").isin(dates))
            clean = clean.join(written.select("reading_id", "reading_date"), ["reading_id", "reading_date"], "left_anti")
        _append_once(clean.select(*ing.clean.columns), f"{out}/clean", batch_id, "reading_date")
        _append_once(ing.quarantine, f"{out}/quarantine", batch_id)

    return readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def ingested_readings(spark: SparkSession, out: str) -> DataFrame:
    """The streamed reading table without its batch tags (copies across batches dropped)."""
    t = spark.read.parquet(f"{out}/clean").drop("batch_id")
    return t.dropDuplicates(["reading_id"]).select(*TELEMETRY.fieldNames(), "reading_date")


# ------------------------------------------------------------------ bin state


def bin_events(readings: DataFrame, pickups: DataFrame) -> DataFrame:
    """Readings and pickups as one stream of fill events; pickups win ties of time."""
    r = readings.select("bin_id", F.col("timestamp").alias("t"), F.lit(0).alias("kind"),
                        F.col("reading_id").alias("rid"), F.lit(None).cast("string").alias("pid"),
                        F.col("sensor_fill_level_pct").alias("fill"), F.lit(None).cast("timestamp").alias("picked"))
    p = (pickups.filter(F.col("collected_at").isNotNull())
         .select("bin_id", F.col("collected_at").alias("t"), F.lit(1).alias("kind"),
                 F.lit(None).cast("long").alias("rid"), F.col("id").alias("pid"),
                 F.col("fill_level_after_pct").alias("fill"), F.col("collected_at").alias("picked")))
    return r.unionByName(p)


def fold_bin_events(events: DataFrame) -> DataFrame:
    return events.groupBy("bin_id").agg(
        F.max_by("fill", F.struct("t", "kind", "rid", "pid")).alias("latest_fill"),
        F.max("picked").alias("latest_pickup"))


def bin_state_from(folded: DataFrame, bins: DataFrame) -> DataFrame:
    """Final bin state: the later of latest reading and pickup sets the fill."""
    j = bins.select("bin_id", "current_fill_level_pct", "last_collected_at").join(folded, "bin_id", "left")
    return j.select("bin_id",
                    F.when(F.col("latest_fill").isNotNull(), clip("latest_fill", 0.0, 100.0))
                    .otherwise(F.col("current_fill_level_pct")).alias("current_fill_level_pct"),
                    F.greatest("last_collected_at", "latest_pickup").alias("last_collected_at"))


def start_bin_state(readings: DataFrame, pickups: DataFrame, out: str, checkpoint: str):
    """Keep per-bin latest fill event and pickup time as a stateful aggregate (update mode)."""
    agg = fold_bin_events(bin_events(readings, pickups))

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_once(batch, f"{out}/updates", batch_id)

    return (agg.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).start())


def streamed_bin_state(spark: SparkSession, out: str, bins: DataFrame) -> DataFrame:
    """Latest update per bin (highest batch id) joined to the register."""
    u = spark.read.parquet(f"{out}/updates")
    last = u.groupBy("bin_id").agg(F.max_by(F.struct("latest_fill", "latest_pickup"), "batch_id").alias("_u"))
    return bin_state_from(last.select("bin_id", "_u.latest_fill", "_u.latest_pickup"), bins)


# ------------------------------------------------------------------ lifecycle


def start_lifecycle(events: DataFrame, out: str, checkpoint: str):
    """Append each micro-batch to the event log, then refold the bins it touched."""
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_once(batch, f"{out}/log", batch_id)
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log")
        touched = batch.select("bin_id").distinct()
        fold = op.fold_lifecycle(log.join(touched, "bin_id", "left_semi").drop("batch_id"))
        _append_once(fold, f"{out}/state", batch_id)

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()


def streamed_lifecycle(spark: SparkSession, out: str) -> DataFrame:
    s = spark.read.parquet(f"{out}/state")
    cols = [c for c in s.columns if c not in ("bin_id", "batch_id")]
    last = s.groupBy("bin_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_s"))
    return last.select("bin_id", *[F.col(f"_s.{c}").alias(c) for c in cols])


__all__ = ["read_stream", "run_to_end", "start_ingest_telemetry",
           "ingested_readings", "start_bin_state", "streamed_bin_state", "start_lifecycle",
           "streamed_lifecycle", "fold_bin_events", "bin_events", "bin_state_from"]
