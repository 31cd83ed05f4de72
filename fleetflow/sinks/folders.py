"""Topic-like sinks on a shared file system, and their readers.

A *topic folder* receives one sub-folder per micro-batch, ``batch=<id>``,
written with overwrite: a batch replayed after a failure rewrites the same
folder, so every message is stored once however often a batch runs.  Within a
batch, messages are hash-partitioned by message key and sorted by arrival, so
each key's messages sit in one file in order.

* an **append topic** holds every message (status changes, plain readings);
* a **changelog** holds updates; its current state is the last update per key
  (minute sums, word counts, latest statuses).

The same frames can go to Kafka with :func:`write_kafka`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, key: Sequence[str],
                order: Sequence[str] = (), partitions: int | None = None) -> None:
    """Write one micro-batch to ``path/batch=<batch_id>`` (idempotent per batch)."""
    key, order = list(key), list(order)
    out = df.repartition(partitions, *key) if partitions else df.repartition(*key)
    out.sortWithinPartitions(*key, *order).write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless that folder exists.

    The folder appears complete or not at all, so a stream that reads its parent
    never sees the files of a failed try.
    """
    jvm, spark = df.sparkSession.sparkContext._jvm, df.sparkSession
    parent, _, name = path.rpartition("/")
    unfinished, final = (jvm.org.apache.hadoop.fs.Path(p) for p in (f"{parent}/_{name}", path))
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(final):
        df.write.mode("overwrite").parquet(unfinished.toString())
        if not files.rename(unfinished, final):
            raise OSError(f"could not rename {unfinished} to {final}")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Every message of a topic folder, with the micro-batch it came in."""
    return (spark.read.option("basePath", path).parquet(f"{path}/batch=*")
            .withColumnRenamed("batch", BATCH_COL))


def read_changelog(spark: SparkSession, path: str, key: Sequence[str],
                   order: Sequence[str] = (), by_batch: bool = True) -> DataFrame:
    """Current state of a changelog folder: the last update of each key.

    Updates are ordered by micro-batch, then by ``order`` within a batch; with
    ``by_batch=False`` by ``order`` alone (for updates that carry their own
    position in the source).  ``max_by`` is combined map-side, so a key with
    many updates never gathers them in one place.
    """
    log = read_topic(spark, path)
    cols = [c for c in log.columns if c != BATCH_COL]
    rank = F.struct(*([F.col(BATCH_COL)] if by_batch else []), *[F.col(c) for c in order])
    last = F.max_by(F.struct(*[F.col(c) for c in cols if c not in key]), rank)
    return log.groupBy(*key).agg(last.alias("_last")).select(*key, "_last.*")


def write_kafka(df: DataFrame, bootstrap: str, topic: str, options: dict | None = None) -> None:
    """Publish ``message_key`` / ``message_value`` rows to a Kafka topic."""
    writer = (df.select(F.col("message_key").alias("key"), F.col("message_value").alias("value"))
              .write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()

