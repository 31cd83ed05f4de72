"""Ordered per-key work that survives hot keys.

Arrival order is ``(src_partition, src_offset)``.  A per-key window such as
``lag(...) over (partition by vehicle_id order by src_partition, src_offset)``
puts every row of a key into one task; one bench vehicle or one topic
partition can hold a large share of all rows.  The helpers here split each
key's rows into *chunks* of at most ``chunk_offsets`` consecutive offsets of one
partition, do the ordered work inside each chunk with an ordinary window, and
resolve what crosses chunk edges on a per-chunk summary table (one row per
chunk, so it stays small however hot a key is).

All three helpers hash-partition the rows once, by key and chunk; the
de-duplication, the in-chunk window and the chunk summary reuse that
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.config import DEFAULT_CHUNK_OFFSETS

CHUNK = "_chunk"
TIME_TIES = ["at_partition", "at_offset"]
HOUR_US = 3_600_000_000

#: Rows that one task orders at most, as long as their keys spread.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, rows_per_task: int | None = None) -> int | None:
    """How many tasks should order ``rows``, so that the memory of a task does not grow with them.

    None if the session's number of shuffle partitions is enough.  The rows are
    counted, which is cheap for a table.
    """
    needed = -(-rows.count() // (rows_per_task or ROWS_PER_TASK))
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _partition_keys(keys: Sequence[str]) -> list[str]:
    out = list(keys)
    for c in ("src_partition", CHUNK):
        if c not in out:
            out.append(c)
    return out


def _chunked(df: DataFrame, keys: Sequence[str], chunk_offsets: int, order: Sequence[str],
             drop_copies: bool, keys_present: bool = False, tasks: int | None = None) -> tuple[DataFrame, list[str]]:
    pk = _partition_keys(keys)
    d = df.withColumn(CHUNK, F.expr(f"src_offset div {int(chunk_offsets)}"))
    if keys_present:
        present = F.lit(True)
        for c in pk:
            present = present & F.col(c).isNotNull()
        d = d.where(present)
    # In time order all rows have the same partition.  Windows leave a constant out of their keys,
    # so rows spread by it too would be shuffled again for them.
    spread = [c for c in pk if c != "src_partition" or TIME_TIES[0] not in df.columns]
    d = d.repartition(tasks, *spread) if tasks else d.repartition(*spread)
    if drop_copies:
        # Copies agree in every column, so they meet in the sort that the ordered
        # work needs anyway; a distinct would hold all rows of a task in hash tables too.
        alike = [*pk, *order, *(c for c in d.columns if c not in (*pk, *order))]
        d = d.withColumn("_copy", F.row_number().over(Window.partitionBy(*alike).orderBy(*order))).where("_copy = 1").drop("_copy")
    return d, pk


def neighbor_in_order(df: DataFrame, keys: Sequence[str], carry: Sequence[str], *,
                      previous: bool = True, tiebreak: Sequence[str] = (),
                      chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
                      drop_copies: bool = False, out: str = "neighbor", tasks: int | None = None) -> DataFrame:
    """Add ``out``: the ``carry`` columns of the previous (or next) row of the same key.

    Rows are ordered by ``(src_partition, src_offset, *tiebreak)`` within each
    key; ``out`` is null for the key's first (or last) row.  With
    ``drop_copies``, identical rows (redelivered copies) are dropped first.
    ``tasks`` (see :func:`tasks_for`) share the rows.
    """
    cols = df.columns
    order = ["src_offset", *tiebreak]
    d, pk = _chunked(df, keys, chunk_offsets, order, drop_copies, tasks=tasks)
    sort = [F.col(c) if previous else F.col(c).desc() for c in order]
    w = Window.partitionBy(*pk).orderBy(*sort)
    carried = F.struct(*[F.col(c) for c in carry])
    body = (d.withColumn("_rn", F.row_number().over(w))
             .withColumn(out, F.lag(carried).over(w))
             .where(F.col("_rn") > 1)
             .select(*cols, out))

    rank = F.struct(*[F.col(c) for c in order])
    near, far = (F.min_by, F.max_by) if previous else (F.max_by, F.min_by)
    edges = d.groupBy(*pk).agg(near(F.struct(*[F.col(c) for c in cols]), rank).alias("_edge"),
                               far(carried, rank).alias("_far"))
    chunk_sort = [F.col("src_partition"), F.col(CHUNK)]
    if not previous:
        chunk_sort = [c.desc() for c in chunk_sort]
    wc = Window.partitionBy(*keys).orderBy(*chunk_sort)
    edges = edges.select("_edge.*", F.lag("_far").over(wc).alias(out))
    return body.unionByName(edges)


def prefix_aggregate(df: DataFrame, keys: Sequence[str], value: str, out: str, *,
                     how: str = "sum", inclusive: bool = True, tiebreak: Sequence[str] = (),
                     chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
                     drop_copies: bool = False, tasks: int | None = None) -> DataFrame:
    """Add ``out``: sum or max of ``value`` over the key's rows up to this one.

    Order is ``(src_partition, src_offset, *tiebreak)``.  With
    ``inclusive=False`` the row itself is left out (null for the first row).
    Rows with a null key or position have no prefix and are not returned.
    With ``drop_copies``, identical rows (redelivered copies) are dropped first.
    ``tasks`` (see :func:`tasks_for`) share the rows.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    cols = df.columns
    # Rows meet their chunk's prefix in an equi-join, so a row with a null key
    # could never be matched.  Stating that filter up front keeps the rows
    # branch and the chunk branch identical below the shuffle, so the shuffle
    # (and everything before it) runs once and is reused.
    order = ["src_offset", *tiebreak]
    d, pk = _chunked(df, keys, chunk_offsets, order, drop_copies, keys_present=True, tasks=tasks)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*pk).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inner = d.withColumn("_within", agg(value).over(w))

    wc = (Window.partitionBy(*keys).orderBy("src_partition", CHUNK)
          .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (d.groupBy(*pk).agg(agg(value).alias("_chunk_value"))
               .select(*pk, agg("_chunk_value").over(wc).alias("_before")))
    joined = inner.join(chunks, pk, "inner")
    within, before = F.col("_within"), F.col("_before")
    if how == "sum":
        combined = (F.when(before.isNull(), within)
                    .when(within.isNull(), before)
                    .otherwise(before + within))
    else:
        combined = F.greatest(before, within)
    return joined.select(*cols, combined.alias(out))


def in_time_order(df: DataFrame, ts: str = "record_ts") -> DataFrame:
    """``df`` with its time in microseconds as position, so that the helpers above order by time.

    The arrival position moves to the columns ``TIME_TIES``, which break ties.
    Chunks of ``chunk_offsets`` are then stretches of time.  Rows without a time
    have no place and are left out.
    """
    moved = df.withColumnsRenamed(dict(zip(("src_partition", "src_offset"), TIME_TIES)))
    return moved.where(F.col(ts).isNotNull()).withColumns({"src_partition": F.lit(0), "src_offset": F.unix_micros(ts)})


def previous_in_time(df: DataFrame, keys: Sequence[str], time_ms: str, *, bucket_ms: int = 3_600_000,
                     tiebreak: Sequence[str] = (), out: str = "previous_ms") -> DataFrame:
    """Add ``out``: the ``time_ms`` of the key's previous row in time order (null for its first).

    Rows are ordered by ``(time_ms, *tiebreak)`` within each key.  Like
    :func:`neighbor_in_order`, a key's rows are split into buckets (here of
    ``bucket_ms`` of time) ordered with an ordinary window, and each bucket's
    first row takes the latest time of the key's previous non-empty bucket
    from a one-row-per-bucket table.
    """
    bucket = "_bucket"
    cols = df.columns
    pk = [*keys, bucket]
    d = (df.withColumn(bucket, F.floor(F.col(time_ms) / F.lit(int(bucket_ms))).cast("long"))
           .where(F.col(bucket).isNotNull())
           .repartition(*pk))
    order = [time_ms, *tiebreak]
    w = Window.partitionBy(*pk).orderBy(*order)
    body = (d.withColumn("_rn", F.row_number().over(w))
             .withColumn(out, F.lag(time_ms).over(w))
             .where(F.col("_rn") > 1)
             .select(*cols, out))
    rank = F.struct(*[F.col(c) for c in order])
    edges = d.groupBy(*pk).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_edge"),
                               F.max(time_ms).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    edges = edges.select("_edge.*", F.lag("_last").over(wb).alias(out))
    return body.unionByName(edges)
