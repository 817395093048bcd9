"""Spark session helpers and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tarpit") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TARPIT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        # One BLAS thread per Python worker: the workers already fill every core.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", os.environ.get("TARPIT_BLAS_THREADS", "1"))
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    created and registered, so a laptop run works; a cluster must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tarpit-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Base folder for tables and reports the jobs write.

    ``spark.tarpit.outputDir`` wins; otherwise a ``tarpit-output`` folder next to
    the checkpoint folder is used.
    """
    configured = spark.conf.get("spark.tarpit.outputDir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tarpit-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing in it exists yet."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
