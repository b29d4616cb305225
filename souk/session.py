"""Session defaults and the shared folder for checkpoints and staged writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and shuffle sizes
# from runtime statistics, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Most shuffled bytes are hexadecimal ids, which the default codec leaves as long as they are.
    "spark.io.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    # The refresh submits the independent tables of a stage as concurrent jobs.
    "spark.scheduler.mode": "FAIR",
    # Streaming deduplication and line survivors keep large keyed state: RocksDB keeps
    # it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "souk",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged table writes and streaming progress live here, because every
    executor and a restarted driver must see them. On a cluster the setting is
    required: a machine-local folder would not survive the loss of that machine. Only
    in local mode, where the one machine is the whole cluster, an unset folder is
    replaced by a fresh scratch folder on that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
        folder = tempfile.mkdtemp(prefix="souk-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
