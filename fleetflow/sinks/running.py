"""Tables that a stream keeps up to date: a log of micro-batches with snapshots.

Each micro-batch appends its rows under its own number, replacing what a failed
try left there.  Every so often the rows so far are merged into a snapshot, so a
reader takes the newest snapshot and the few batches after it: reading costs as
much as the table has keys, however long the stream has run.  A batch that is tried
again sees the table as it was before that batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetflow.sinks.tables import committed_versions

SNAPSHOT_EVERY = 20  # micro-batches


@dataclass(frozen=True)
class RunningTable:
    """``merge`` turns rows of several batches into the table's rows; applying it twice changes nothing."""

    root: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table after all batches, or those ``before`` one; None if there are none."""
        def earlier(part: str, after: int = -1) -> list[int]:
            return [v for v in committed_versions(spark, f"{self.root}/{part}", after) if before is None or v < before]

        snapshot = earlier("snapshots")[-1:]
        tail = earlier("batches", *snapshot)
        paths = [f"{self.root}/snapshots/v={v}" for v in snapshot] + [f"{self.root}/batches/v={v}" for v in tail]
        return self.merge(spark.read.parquet(*paths)) if paths else None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batches/v={batch_id}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            self.read(rows.sparkSession, batch_id + 1).write.mode("overwrite").parquet(f"{self.root}/snapshots/v={batch_id}")
