"""Session helpers.

The library runs on whatever ``SparkSession`` it is given.  Jobs that cut
lineage need a checkpoint folder on shared storage; it is read from the
session (``spark.checkpoint.dir``), never taken from a machine-local
temporary folder, which would not survive a lost executor on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (dedup keys, per-key totals, open windows) lives in
    # RocksDB on local disk rather than on the JVM heap.
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise it
    falls back to a folder under the session's warehouse directory, which
    is where the session keeps tables and so lies on storage every
    executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def build_session(master: str | None = None, app_name: str = "logtally",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
