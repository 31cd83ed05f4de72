"""A versioned latest-status table on the shared file system.

Each upsert writes a complete new version ``v=<n>`` next to the previous one;
readers always take the newest committed version (one with Spark's
``_SUCCESS`` marker), so a reader never sees a half-written table and a
failed upsert leaves the previous version in force.  Re-running an upsert with
the same input produces a version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetflow.operators.store import merge_latest_status

LATEST_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reading_ms", T.LongType()),
])


def committed_versions(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Numbers of the committed versions ``v=<n>`` under ``root``, ascending, from ``after`` on."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and int(name[2:]) > after:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


class LatestStatusTable:
    """Latest status per vehicle, kept as numbered snapshots under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def version(self, spark: SparkSession) -> int | None:
        versions = committed_versions(spark, self.root)
        return versions[-1] if versions else None

    def read(self, spark: SparkSession) -> DataFrame:
        """Whole table content: one row per vehicle, no filter or paging."""
        v = self.version(spark)
        if v is None:
            return spark.createDataFrame([], LATEST_SCHEMA)
        return spark.read.schema(LATEST_SCHEMA).parquet(f"{self.root}/v={v}")

    def upsert(self, updates: DataFrame) -> int:
        """Merge ``vehicle_id, status, reading_ms`` rows in by vehicle; returns the new version."""
        spark = updates.sparkSession
        v = self.version(spark)
        merged = merge_latest_status(self.read(spark), updates)
        new = 0 if v is None else v + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/v={new}")
        return new
