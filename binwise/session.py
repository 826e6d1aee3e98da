"""Spark session settings and shared storage locations.

The library never invents storage locations on its own: every writer takes an
output path.  Jobs that need scratch space for lineage cuts or streaming
checkpoints take it from ``spark.checkpoint.dir``, which a cluster points at a
shared file system.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every session of this library should carry.  Timestamps are
#: compared and bucketed in UTC, AQE re-plans joins and shuffle sizes at run
#: time (including splitting skewed join partitions) and the web UI stays off.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Kryo serialises the statistics arrays that forest training shuffles far faster.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "binwise", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    In local mode the driver JVM runs every task, so its heap is the only
    memory setting that matters (the forests need several GB).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local default would lose
    state when an executor or the driver host goes away.  A local-mode session
    without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared file system to lose.
        root = tempfile.mkdtemp(prefix="binwise-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


#: Settings under which wide tables are computed and written.
_WIDE_TABLES = {
    # Bytes of a generated method up to which the JVM compiles it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Their rows take long to compute, so tasks get fewer bytes and end together.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A task writes to its few partition folders at once instead of sorting wide rows by folder.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Keep the code generated for wide tables in methods that the JVM compiles, and their tasks short.

    Spark puts all columns of a step into one method; one above 8000 bytes is
    interpreted for every row.  Actions within this block split such steps.
    """
    before = {name: spark.conf.get(name) for name in _WIDE_TABLES}
    for name, value in _WIDE_TABLES.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run pandas functions on executors need the package there; this
    zips it and adds it with ``addPyFile``, the same thing ``--py-files`` does.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="binwise-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "binwise"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
