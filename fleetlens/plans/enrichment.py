"""Enrichment joins, skewed and salted joins, and partition layout jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import joins, layout
from fleetlens.operators.checks import same_rows
from fleetlens.operators.synthesis import inject_hot_key, keyed_sample
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles

# Share of readings pushed onto the hot vehicle, and the share kept by sampling, in the skew tests.
SKEW_RATE = 0.30
SAMPLE_FRACTION = 0.5
PROFILE_SKEW_RATE = 0.70
LAYOUT_PARTITIONS = 5
SALT_BUCKETS = 2


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_telemetry(spark, data_dir), read_vehicles(spark, data_dir)


def enrich_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered reading with its registry attributes; the optimizer picks the join."""
    return joins.enrich(*_inputs(spark, data_dir), strategy="auto")


def broadcast_enrich_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows with the (size-checked) registry sent to every executor; readings stay in place."""
    return joins.enrich(*_inputs(spark, data_dir), strategy="broadcast")


def sort_merge_enrich_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows with both sides shuffled by vehicle and merged, whatever the registry's size."""
    return joins.enrich(*_inputs(spark, data_dir), strategy="merge")


def salted_enrich_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows with each vehicle's readings spread over two salts and registry rows copied per salt."""
    return joins.enrich(*_inputs(spark, data_dir), strategy="salted", salt_buckets=SALT_BUCKETS)


def prepartitioned_enrich_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hash-partitioned into five by vehicle, joined plainly and with the registry broadcast.

    The readings are stored in that layout once, and both joins read them from there without another shuffle.
    Both forms run once; a mismatch raises. The stored rows of the broadcast form are returned.
    """
    telemetry, vehicles = _inputs(spark, data_dir)
    stored = storage.stage_buckets(spark, telemetry, fresh_folder(spark, "readings_by_vehicle"), "vehicle_id", LAYOUT_PARTITIONS)
    laid_out = joins.prepartitioned(stored, LAYOUT_PARTITIONS)
    plain = joins.enrich(laid_out, vehicles, strategy="auto")
    broadcast = joins.enrich(laid_out, vehicles, strategy="broadcast")
    broadcast = storage.stage_parquet(spark, broadcast, fresh_folder(spark, "prepartitioned_join"))
    if not same_rows(plain, broadcast):
        raise RuntimeError("plain and broadcast joins of the partitioned readings disagree")
    return broadcast


def skewed_readings(telemetry: DataFrame) -> DataFrame:
    """Thirty percent of messages moved onto the hot vehicle, then a keyed half kept."""
    return keyed_sample(inject_hot_key(telemetry, SKEW_RATE), SAMPLE_FRACTION)


def vehicle_counts(joined: DataFrame) -> DataFrame:
    """Joined rows per vehicle id."""
    return joined.groupBy("vehicle_id").agg(F.count("*").alias("readings"))


def skewed_vehicle_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per vehicle through a shuffled (sort-merge) join of the skewed readings."""
    telemetry, vehicles = _inputs(spark, data_dir)
    readings = skewed_readings(telemetry).select("msg_id", "received_at", "vehicle_id")
    return vehicle_counts(joins.enrich(readings, vehicles.select("vehicle_id"), strategy="merge"))


def salted_vehicle_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts through a two-way salted join; equal to the unsalted result."""
    telemetry, vehicles = _inputs(spark, data_dir)
    readings = skewed_readings(telemetry).select("msg_id", "received_at", "vehicle_id")
    salted = joins.salted_join(readings, vehicles.select("vehicle_id"), "vehicle_id", n=SALT_BUCKETS)
    return vehicle_counts(salted)


def partition_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition after 70% of messages go to one vehicle and rows are hash-partitioned into five."""
    telemetry = read_telemetry(spark, data_dir)
    skewed = inject_hot_key(telemetry, PROFILE_SKEW_RATE)
    return layout.partition_profile(spark, layout.repartition_by_key(skewed, LAYOUT_PARTITIONS), LAYOUT_PARTITIONS)


def repartition_by_vehicle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry in five partitions, every reading of a vehicle id in one of them."""
    return layout.repartition_by_key(read_telemetry(spark, data_dir), LAYOUT_PARTITIONS, packed=True)


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

ENRICH_JOIN_SQL = """
SELECT t.*, v.model, v.plant, v.year, v.brand, v.vehicle_type, v.fuel_type, v.purchase_year, v.city, v.region, v.driver_id
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
"""

_U = "(('0x' || substr(md5('42|{tag}|' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296)"

SKEWED_VEHICLE_COUNTS_SQL = f"""
WITH s AS (
  SELECT CASE WHEN {_U.format(tag='hot')} < 0.30 THEN 'VH000000007' ELSE vehicle_id END AS vehicle_id
  FROM telemetry WHERE {_U.format(tag='sample')} < 0.5
)
SELECT s.vehicle_id, CAST(count(*) AS BIGINT) AS readings
FROM s JOIN fleet_vehicles v ON s.vehicle_id = v.vehicle_id
GROUP BY s.vehicle_id
"""
