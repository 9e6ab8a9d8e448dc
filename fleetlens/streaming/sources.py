"""Telemetry as a stream, and landing a stream in a Parquet table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.sources.tables import TELEMETRY_SCHEMA


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob), read with the declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """``writer`` set to process what has arrived and stop, or to look for arrivals every minute."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Append ``df`` to a file sink with its progress checkpointed beside the output.

    The file sink commits each micro-batch in its own log keyed by batch id, so a
    restart from the checkpoint neither loses nor repeats rows (exactly once).
    With ``available_now`` the query processes what has arrived and stops.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return triggered(writer, available_now).start(sink)


def land_telemetry(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land arriving telemetry files in a Parquet table, unchanged; runs on unless ``available_now``."""
    return start(telemetry_stream(spark, source, max_files_per_trigger), table, checkpoint, available_now=available_now)
