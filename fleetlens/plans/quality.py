"""Data-quality reports: validation counts, deduplication, orphans, silence and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.registry import clean_vehicle_registry
from fleetlens.operators import quality
from fleetlens.sources.tables import read_telemetry, read_vehicles


def validate_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of the eight data-quality checks, with the table's row count."""
    return quality.validate(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))


def dedupe_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-received delivery of every message."""
    return quality.first_deliveries(read_telemetry(spark, data_dir))


def clean_vehicle_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with body-style labels normalised for case and spaces."""
    return clean_vehicle_registry(read_vehicles(spark, data_dir))


def orphan_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the registry join drops, with the reason and whether a cleaned id would match."""
    return quality.orphan_readings(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))


def silent_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vehicles that sent no telemetry."""
    return quality.silent_vehicles(read_telemetry(spark, data_dir), read_vehicles(spark, data_dir))


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, share and largest delay per arrival-delay bucket."""
    return quality.late_arrival_profile(read_telemetry(spark, data_dir))


def hot_vehicle_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vehicle ids sending the most rows, with their share (finds join skew)."""
    return quality.hot_keys(read_telemetry(spark, data_dir), k=20)


def reporting_vehicle_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct vehicle ids present in telemetry."""
    return quality.distinct_keys(read_telemetry(spark, data_dir))


def reporting_vehicle_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many groups a grouping of telemetry by vehicle id yields."""
    return quality.group_count(read_telemetry(spark, data_dir))


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

VALIDATE_TELEMETRY_SQL = """
WITH counts AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle,
    count(*) FILTER (WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM fleet_vehicles)) AS unknown_vehicle,
    count(*) FILTER (WHERE speed < 0 OR speed > 200) AS speed_range,
    count(*) FILTER (WHERE engine_temp < -40 OR engine_temp > 150) AS engine_temp_range,
    count(*) FILTER (WHERE fuel_level < 0 OR fuel_level > 100) AS fuel_range,
    count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)) AS bad_position,
    count(*) - count(DISTINCT msg_id) AS repeat_delivery,
    count(*) FILTER (WHERE received_at > event_time + INTERVAL 10 MINUTE) AS late_arrival
  FROM telemetry
)
SELECT c."check", CAST(c.failed_rows AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows
FROM counts, LATERAL (VALUES ('null_vehicle', null_vehicle), ('unknown_vehicle', unknown_vehicle),
   ('speed_range', speed_range), ('engine_temp_range', engine_temp_range), ('fuel_range', fuel_range),
   ('bad_position', bad_position), ('repeat_delivery', repeat_delivery), ('late_arrival', late_arrival)) AS c("check", failed_rows)
"""

DEDUPE_TELEMETRY_SQL = """
SELECT msg_id, vehicle_id, event_time, received_at, speed, engine_temp, fuel_level, lat, lon, distance, fuel_consumed, diag
FROM telemetry
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
"""

CLEAN_VEHICLE_REGISTRY_SQL = """
SELECT vehicle_id,
  CASE upper(regexp_replace(model, '^\\s+|\\s+$', '', 'g'))
    WHEN 'SEDAN' THEN 'Sedan' WHEN 'SUV' THEN 'SUV' WHEN 'TRUCK' THEN 'Truck' WHEN 'VAN' THEN 'Van' END AS model,
  plant, year, brand, vehicle_type, fuel_type, purchase_year, city, region, driver_id
FROM fleet_vehicles
"""

ORPHAN_READINGS_SQL = """
SELECT t.*,
  CASE WHEN t.vehicle_id IS NULL THEN 'null_vehicle' ELSE 'unregistered' END AS reason,
  coalesce(upper(regexp_replace(t.vehicle_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT vehicle_id FROM fleet_vehicles), false)
    AS normalised_match
FROM telemetry t
WHERE t.vehicle_id IS NULL OR t.vehicle_id NOT IN (SELECT vehicle_id FROM fleet_vehicles)
"""

SILENT_VEHICLES_SQL = """
SELECT * FROM fleet_vehicles v
WHERE NOT EXISTS (SELECT 1 FROM telemetry t WHERE t.vehicle_id = v.vehicle_id)
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH b(bucket, lo, hi, ord) AS (VALUES ('<1m', 0, 60, 1), ('1m-10m', 60, 600, 2), ('10m-1h', 600, 3600, 3),
      ('1h-6h', 3600, 21600, 4), ('6h-24h', 21600, 86400, 5), ('>=24h', 86400, NULL, 6)),
d AS (SELECT date_diff('microsecond', event_time, received_at) AS us FROM telemetry),
b2 AS (SELECT bucket, CAST(lo AS BIGINT) * 1000000 AS lo, CAST(hi AS BIGINT) * 1000000 AS hi, ord FROM b)
SELECT b.bucket, CAST(count(d.us) AS BIGINT) AS readings,
       count(d.us) / (SELECT count(*) FROM telemetry) AS share,
       CAST(floor(max(d.us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM b2 AS b LEFT JOIN d ON d.us >= b.lo AND (b.hi IS NULL OR d.us < b.hi)
GROUP BY b.bucket, b.ord ORDER BY b.ord
"""

HOT_VEHICLE_KEYS_SQL = """
WITH c AS (SELECT vehicle_id, count(*) AS readings FROM telemetry GROUP BY vehicle_id)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, vehicle_id ASC NULLS LAST) AS INTEGER) AS rank,
       vehicle_id, CAST(readings AS BIGINT) AS readings, readings / (SELECT count(*) FROM telemetry) AS share
FROM c ORDER BY readings DESC, vehicle_id ASC NULLS LAST LIMIT 20
"""

REPORTING_VEHICLE_IDS_SQL = "SELECT DISTINCT vehicle_id FROM telemetry"

REPORTING_VEHICLE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS groups FROM (SELECT DISTINCT vehicle_id FROM telemetry)"
