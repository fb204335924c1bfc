"""Session settings and the shared working folder.

Jobs that write tables or streaming checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. That folder must be
visible to every executor (HDFS, object storage or a shared mount), so that a
lost executor's work can be redone and lineage can be cut with ``checkpoint()``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on. Times are UTC instants and the
# partition date is a UTC day, so the session zone is pinned to UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python workers get texts in batches of bounded size, however long the texts are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the state changed in each micro-batch, not full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "tidelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; the library never invents a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "(SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return directory.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
