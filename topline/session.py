"""Session settings for the jobs and the shared folder they write scratch tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from runtime
# sizes (a side is broadcast only when its measured size is under the threshold),
# splits skewed join partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    # Streaming aggregations keep one state entry per key with no watermark (late rows
    # always count), so their state lives in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Settings that hold for one running application alone.
_OWN = ("spark.app.", "spark.driver.port", "spark.driver.blockManager.port", "spark.executor.id", "spark.submit.deployMode", "spark.ui.")


def build_session(master: str | None = None, app_name: str = "topline", shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one
    shuffle partition holds roughly 128-256 MB; adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_settings(spark: SparkSession) -> dict[str, str]:
    """The settings with which another process starts a session like ``spark``: its master, addresses, folders and memory too."""
    return {key: value for key, value in dict(spark.conf.getAll).items() if value and not key.startswith(_OWN)}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without that setting a fresh temporary folder is created and
    registered as the checkpoint folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="topline-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    root = shared_root(spark)
    return f"{root}/topline/{purpose}-{uuid.uuid4().hex[:12]}"
