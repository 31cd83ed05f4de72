"""Topic and store readers.

Every reader applies a declared schema; nothing is inferred.  Topic dumps are
parquet tables with one row per delivered record; a record redelivered by an
at-least-once producer appears more than once with identical columns, so the
``read_*`` functions drop the copies by ``(src_partition, src_offset)`` while
``read_*_raw`` keep every delivered row.

The live equivalents read the same columns from Kafka (``kafka_*``) or from a
folder of topic dumps (``stream_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.config import (
    FRAME_SCHEMA, STAT_LOG_SCHEMA, STATUS_STORE_SCHEMA, TEXT_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_frames_raw(spark: SparkSession, path: str, pieces: int | None = None) -> DataFrame:
    """Every delivered telemetry record, copies included.

    ``pieces`` spreads a dump that is stored in too few row groups over so many
    tasks, copies of a record together, before its payloads are parsed.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    return frames.repartition(pieces, "src_partition", "src_offset") if pieces else frames


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry records, one row per ``(src_partition, src_offset)``."""
    return read_frames_raw(spark, path).distinct()


def read_text_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered text record, copies included."""
    return spark.read.schema(TEXT_SCHEMA).parquet(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Text lines from the earliest record, one row per ``(src_partition, src_offset)``."""
    return read_text_raw(spark, path).distinct()


def read_status_store(spark: SparkSession, path: str) -> DataFrame:
    """Persisted status store: vehicle id and the raw state bytes."""
    return spark.read.schema(STATUS_STORE_SCHEMA).parquet(path)


def read_stat_log_raw(spark: SparkSession, path: str) -> DataFrame:
    """Minute-sum changelog records, copies included."""
    return spark.read.schema(STAT_LOG_SCHEMA).parquet(path)


def read_stat_log(spark: SparkSession, path: str) -> DataFrame:
    return read_stat_log_raw(spark, path).distinct()


def _stream_parquet(spark, schema, folder, max_files_per_trigger, file_glob):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # As part of the path, a pattern finds tables stored as one file and as a folder of files;
    # the braces keep a plain name a pattern, which may stand for a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def stream_frames(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Telemetry records as a stream from a folder of dump files, picked up in file order.

    With ``file_glob``, only from the files and folders of files in it whose names match."""
    return _stream_parquet(spark, FRAME_SCHEMA, folder, max_files_per_trigger, file_glob)


def stream_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Text records as a stream from a folder of dump files."""
    return _stream_parquet(spark, TEXT_SCHEMA, folder, max_files_per_trigger, file_glob)


def _kafka(spark, bootstrap, topic, starting_offsets, max_offsets_per_trigger, options):
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def frames_from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka records (``key, value, partition, offset, timestamp``) as telemetry frames."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").alias("payload"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
    )


def text_from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka records as text lines; invalid UTF-8 in a value gives null text."""
    text = F.col("value").cast("string")
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.when(F.is_valid_utf8(text), text).alias("text"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
    )


def kafka_frames(spark: SparkSession, bootstrap: str, topic: str = "vehicle_data",
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Telemetry topic from Kafka with the columns of :data:`FRAME_SCHEMA`."""
    return frames_from_kafka_records(
        _kafka(spark, bootstrap, topic, starting_offsets, max_offsets_per_trigger, options))


def kafka_text(spark: SparkSession, bootstrap: str, topic: str = "test",
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               options: dict | None = None) -> DataFrame:
    """Text topic from Kafka, from the earliest offset by default."""
    return text_from_kafka_records(
        _kafka(spark, bootstrap, topic, starting_offsets, max_offsets_per_trigger, options))
