"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetflow.session import new_work_dir


def keep(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` under the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no more than the
    tasks it ran, and the rows are computed once.
    """
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def over_texts(documents: DataFrame, carry: Sequence[str], fields: str,
               function: Callable[[pa.Array], Sequence[pa.Array]], text: str | Column = "text") -> DataFrame:
    """Apply ``function`` to the text column, or one derived from it, in Arrow batches.

    The result has the carried columns as struct ``row``, so that they can't clash
    with the new ones, and the columns of ``fields`` that ``function`` returns.
    """
    row = T.StructType([documents.schema[name] for name in carry])
    added = T.StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), *function(batch.column("text"))], names=["row", *added.names])

    return (documents.select(F.struct(*(documents[c] for c in carry)).alias("row"), (documents[text] if isinstance(text, str) else text).alias("text"))
            .mapInArrow(run, T.StructType([T.StructField("row", row), *added.fields])))


def map_rows(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str, size: int = 1000) -> DataFrame:
    """Stream each partition's rows, in order, through ``function``, which yields rows of ``fields``.

    Neither side is ever held whole: ``size`` rows leave at a time.
    """
    schema = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in batched(function(rows), size):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)
