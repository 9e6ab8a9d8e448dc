"""Synthetic and enlarged tables derived from the registry and telemetry.

Large generated tables (the month of readings, the benchmark grid) are
written to storage and read back, so every later query sees the same stored
values and the generation is never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.operators import synthesis
from fleetlens.operators.joins import enrich
from fleetlens.operators.replicate import replicate, replicate_tagged
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles

MONTH_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("engine_temp", T.IntegerType()),
        T.StructField("fuel_level", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# CSV form of generated readings: whole-second timestamps, compressed to about a quarter.
MONTH_CSV_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def synthesize_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A month of readings per registered vehicle, written as headed CSV and read back."""
    folder = fresh_folder(spark, "synthetic_month_csv")
    storage.write_csv(synthesis.month_readings(read_vehicles(spark, data_dir)), folder, MONTH_CSV_OPTIONS)
    return storage.read_csv(spark, folder, MONTH_READINGS_SCHEMA, MONTH_CSV_OPTIONS, multi_line=False)


def synthesize_grid_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark grid readings (32 copies, spikes), stored as Parquet and read back."""
    grid = synthesis.grid_readings(read_vehicles(spark, data_dir))
    return storage.stage_parquet(spark, grid, fresh_folder(spark, "synthetic_grid"))


def replicate_tagged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry enlarged 21-fold with copy tags."""
    return replicate_tagged(read_telemetry(spark, data_dir))


def replicate_doubling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry enlarged 32-fold without tags."""
    return replicate(read_telemetry(spark, data_dir), 32)


def assign_driver_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new unique driver id per registered vehicle."""
    return synthesis.assign_driver_ids(read_vehicles(spark, data_dir))


def expand_vehicle_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry multiplied twentyfold with suffixed ids."""
    return synthesis.expand_registry(read_vehicles(spark, data_dir), 20)


def assign_city_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weighted home city and sales region per vehicle, repeatably drawn."""
    return synthesis.assign_city_region(read_vehicles(spark, data_dir))


def jitter_purchase_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase years shifted by a repeatable 0, 1 or 2."""
    vehicles = read_vehicles(spark, data_dir).select("vehicle_id", "purchase_year")
    return synthesis.jitter_integer(vehicles, "purchase_year", 3, "year")


GRID_TICKS = 2593


def _spread_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthesis.spread_for_expansion(read_vehicles(spark, data_dir).select("vehicle_id"), GRID_TICKS)


def vehicle_time_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A five-minute tick grid per vehicle over nine days, ends included."""
    return synthesis.time_grid(_spread_registry(spark, data_dir))


def draw_uniform_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick grid with repeatable uniform speed, distance and fuel."""
    return synthesis.uniform_measures(synthesis.time_grid(_spread_registry(spark, data_dir)))


def correlated_engine_temp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick grid measures plus a speed-correlated engine temperature."""
    grid = synthesis.uniform_measures(synthesis.time_grid(_spread_registry(spark, data_dir)))
    return synthesis.correlated_engine_temp(grid)


def inject_speed_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with about five percent of speeds replaced by spikes."""
    return synthesis.inject_spikes(read_telemetry(spark, data_dir))


def class_speed_redraw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered readings with speed redrawn from a range set by vehicle type."""
    enriched = enrich(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))
    return synthesis.class_speed(enriched)


def inject_hot_vehicle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with thirty percent of messages moved onto one hot vehicle."""
    return synthesis.inject_hot_key(read_telemetry(spark, data_dir), 0.30)


def sample_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable half of the messages, the same whatever the partitioning."""
    return synthesis.keyed_sample(read_telemetry(spark, data_dir), 0.5)


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

def _u(tag: str, key: str) -> str:
    return f"(('0x' || substr(md5('42|{tag}|' || {key}), 1, 8))::BIGINT / 4294967296)"


_MSG = "CAST(msg_id AS VARCHAR)"
_TICK = "vehicle_id || '|' || strftime(event_time, '%Y-%m-%d %H:%M:%S')"

VEHICLE_TIME_GRID_SQL = """
SELECT v.vehicle_id, CAST(g.t AS TIMESTAMP) AS event_time
FROM fleet_vehicles v,
     unnest(generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-10 00:00:00', INTERVAL 5 MINUTE)) AS g(t)
"""

DRAW_UNIFORM_MEASURES_SQL = f"""
SELECT vehicle_id, event_time,
       CAST(floor(100 * {_u('speed', _TICK)}) AS INTEGER) AS speed,
       5 * {_u('dist', _TICK)} AS distance,
       2 * {_u('fuel', _TICK)} AS fuel_consumed
FROM ({VEHICLE_TIME_GRID_SQL}) g
"""

CORRELATED_ENGINE_TEMP_SQL = f"""
SELECT *, CAST(0.7 AS DOUBLE) * speed + 60 + 30 * {_u('temp', _TICK)} AS engine_temp
FROM ({DRAW_UNIFORM_MEASURES_SQL}) m
"""

EXPAND_VEHICLE_REGISTRY_SQL = """
SELECT v.vehicle_id || '_' || CAST(n AS VARCHAR) AS vehicle_id, model, plant, year, brand, vehicle_type, fuel_type,
       purchase_year, city, region, driver_id
FROM fleet_vehicles v, range(1, 21) AS r(n)
"""

ASSIGN_CITY_REGION_SQL = f"""
SELECT vehicle_id,
       CASE WHEN {_u('city', 'vehicle_id')} < 0.30 THEN 'Bangalore'
            WHEN {_u('city', 'vehicle_id')} < 0.72 THEN 'Mumbai' ELSE 'Delhi' END AS city,
       CASE WHEN {_u('region', 'vehicle_id')} < 0.7 THEN 'South' ELSE 'North' END AS region
FROM fleet_vehicles
"""

JITTER_PURCHASE_YEAR_SQL = f"""
SELECT vehicle_id, CAST(purchase_year + floor(3 * {_u('year', 'vehicle_id')}) AS BIGINT) AS purchase_year
FROM fleet_vehicles
"""

INJECT_SPEED_SPIKES_SQL = f"""
SELECT msg_id, vehicle_id, event_time, received_at,
       CASE WHEN {_u('spike', _MSG)} < 0.05 THEN 120 * {_u('spike_value', _MSG)} ELSE CAST(speed AS DOUBLE) END AS speed,
       engine_temp, fuel_level, lat, lon, distance, fuel_consumed, diag
FROM telemetry
"""

CLASS_SPEED_REDRAW_SQL = f"""
SELECT t.msg_id, t.vehicle_id, t.event_time, t.received_at,
       CASE WHEN v.vehicle_type = 'Truck' THEN 20 + 20 * {_u('class_speed', 'CAST(t.msg_id AS VARCHAR)')}
            WHEN v.vehicle_type = 'SUV' THEN 40 + 40 * {_u('class_speed', 'CAST(t.msg_id AS VARCHAR)')}
            ELSE 80 + 40 * {_u('class_speed', 'CAST(t.msg_id AS VARCHAR)')} END AS speed,
       t.engine_temp, t.fuel_level, t.lat, t.lon, t.distance, t.fuel_consumed, t.diag,
       v.model, v.plant, v.year, v.brand, v.vehicle_type, v.fuel_type, v.purchase_year, v.city, v.region, v.driver_id
FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id
"""

INJECT_HOT_VEHICLE_SQL = f"""
SELECT msg_id, CASE WHEN {_u('hot', _MSG)} < 0.30 THEN 'VH000000007' ELSE vehicle_id END AS vehicle_id,
       event_time, received_at, speed, engine_temp, fuel_level, lat, lon, distance, fuel_consumed, diag
FROM telemetry
"""

SAMPLE_READINGS_SQL = f"SELECT * FROM telemetry WHERE {_u('sample', _MSG)} < 0.5"

REPLICATE_TAGGED_SQL = """
SELECT t.*, CAST(d AS INTEGER) AS dup_id
FROM telemetry t, unnest([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19]) AS u(d)
"""

REPLICATE_DOUBLING_SQL = "SELECT t.* FROM telemetry t, range(32) AS r(n)"

SYNTHESIZE_READINGS_SQL = """
WITH g AS (
  SELECT v.vehicle_id, CAST(g.t AS TIMESTAMP) AS ts
  FROM fleet_vehicles v,
       unnest(generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-30 23:55:00', INTERVAL 5 MINUTE)) AS g(t)
), k AS (SELECT *, vehicle_id || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S') AS key FROM g)
SELECT ts AS timestamp, vehicle_id,
  CAST(floor(121 * (('0x' || substr(md5('42|speed|' || key), 1, 8))::BIGINT / 4294967296)) AS INTEGER) AS speed,
  CAST(70 + floor(51 * (('0x' || substr(md5('42|temp|' || key), 1, 8))::BIGINT / 4294967296)) AS INTEGER) AS engine_temp,
  CAST(10 + floor(91 * (('0x' || substr(md5('42|fuel|' || key), 1, 8))::BIGINT / 4294967296)) AS INTEGER) AS fuel_level,
  round(12.9 + (('0x' || substr(md5('42|lat|' || key), 1, 8))::BIGINT / 4294967296), 5) AS lat,
  round(77.5 + (('0x' || substr(md5('42|lon|' || key), 1, 8))::BIGINT / 4294967296), 5) AS lon
FROM k
"""

SYNTHESIZE_GRID_READINGS_SQL = f"""
WITH m AS ({CORRELATED_ENGINE_TEMP_SQL}),
c AS (SELECT m.*, CAST(n AS INTEGER) AS copy,
             {_TICK} || '|' || CAST(n AS VARCHAR) AS g2 FROM m, range(1, 33) AS r(n))
SELECT vehicle_id, event_time, copy,
       CASE WHEN {_u('spike', 'g2')} < 0.05 THEN 120 * {_u('spike_value', 'g2')} ELSE CAST(speed AS DOUBLE) END AS speed,
       distance, fuel_consumed, engine_temp
FROM c
"""
