"""Storage jobs: Parquet, CSV and Delta copies, footprints, two-file writes and CSV ingest.

Each run writes into new folders under the shared work folder and returns the
rows read back from storage, so the result shows what a reader of the stored
copy gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import fresh_folder
from fleetlens.sources import feed, storage
from fleetlens.sources.tables import TELEMETRY_SCHEMA, read_feed_lines, read_telemetry


def telemetry_parquet_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry stored as a Parquet folder (overwrite) and read back from storage."""
    folder = fresh_folder(spark, "telemetry_parquet")
    storage.write_parquet(read_telemetry(spark, data_dir), folder)
    return storage.read_parquet(spark, folder, TELEMETRY_SCHEMA)


def telemetry_csv_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry stored as a headed CSV folder (overwrite) and read back with the declared schema."""
    folder = fresh_folder(spark, "telemetry_csv")
    storage.write_csv(read_telemetry(spark, data_dir), folder)
    return storage.read_csv(spark, folder, TELEMETRY_SCHEMA)


def telemetry_delta_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Delta table with telemetry and return its latest version.

    Raises :class:`fleetlens.sources.storage.FormatUnavailable` when the Delta
    connector is not installed; no other format is written in its place.
    """
    folder = fresh_folder(spark, "telemetry_delta")
    storage.write_delta(read_telemetry(spark, data_dir), folder)
    return storage.read_delta(spark, folder)


def telemetry_storage_footprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and data files of telemetry stored as headed CSV and as Parquet (default compression)."""
    telemetry = read_telemetry(spark, data_dir)
    csv_dir = fresh_folder(spark, "footprint_csv")
    parquet_dir = fresh_folder(spark, "footprint_parquet")
    storage.write_csv(telemetry, csv_dir)
    storage.write_parquet(telemetry, parquet_dir)
    return storage.footprint(spark, csv_dir, "csv").unionByName(storage.footprint(spark, parquet_dir, "parquet"))


def coalesced_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry stored as exactly two Parquet files without a full shuffle, read back."""
    folder = fresh_folder(spark, "telemetry_two_files")
    storage.write_in_files(read_telemetry(spark, data_dir), folder, files=2)
    return storage.read_parquet(spark, folder, TELEMETRY_SCHEMA)


def _ingested(spark: SparkSession, data_dir: str) -> str:
    folder = fresh_folder(spark, "feed_ingest")
    feed.ingest(read_feed_lines(spark, data_dir), folder)
    return folder


def ingest_feed_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gateway lines, store valid readings and quarantine side by side, return the readings."""
    return feed.read_ingested(spark, _ingested(spark, data_dir), "valid")


def feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gateway lines, store both outcomes, return the quarantined lines with reasons."""
    return feed.read_ingested(spark, _ingested(spark, data_dir), "quarantined")
