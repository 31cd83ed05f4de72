"""Session settings and the shared working folder.

Jobs that write intermediate tables, sinks or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
on a machine-local path.  When the session has no such folder,
:func:`work_root` uses one on the cluster's default file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "fleetflow",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    UTC session time, adaptive execution (partition coalescing, skew-join
    splitting), Arrow transfer for the streaming state functions, and - for
    streams - the RocksDB state store with changelog checkpointing, so
    per-vehicle and per-window state lives off-heap and spills to disk instead
    of filling executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context); when neither is set, a folder of the user on the default file
    system, which all executors of a cluster share.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        jvm = sc._jvm
        files = jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        root = files.makeQualified(jvm.org.apache.hadoop.fs.Path(f"/tmp/fleetflow-{sc.sparkUser()}")).toString()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"



def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` on its file system if missing (a no-op when it exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path
