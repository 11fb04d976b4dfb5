"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and shuffle widths from
# runtime sizes and splits skewed partitions; streaming state lives in RocksDB
# (off the JVM heap, checkpointed as changelogs); the session clock is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tarmac", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so every executor
    can reach them and a lost executor loses nothing.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session has no cluster to share with.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tarmac/{job}/{uuid.uuid4().hex}"


def settled(frame: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared folder, for small results that are read several times."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Keep the cluster's ``spark.checkpoint.dir``; use ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(fallback)
    return shared_dir(spark)
