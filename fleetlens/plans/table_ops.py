"""Single-step table operations over the fleet tables.

Each job shows one DataFrame building block on real telemetry: scans,
projections, filters, joins on two keys, aggregates, sorts, unions and column
functions. They are the pieces the larger reports are made of, kept as
runnable queries so each can be checked and timed on its own.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.draws import message_uniform
from fleetlens.functions.features import FLAG_RULES, engine_stress, speed_category, threshold_flags
from fleetlens.plans.health import daily_vehicle_health
from fleetlens.session import fresh_folder
from fleetlens.sources import storage
from fleetlens.sources.tables import TELEMETRY_SCHEMA, read_feed_lines, read_telemetry, read_vehicles


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_telemetry(spark, data_dir)


# ---------------------------------------------------------------- scans

def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry stored as headed CSV, read back with types inferred from the text (an extra pass)."""
    folder = fresh_folder(spark, "csv_scan")
    storage.write_csv(_t(spark, data_dir), folder)
    opts = dict(storage.CSV_OPTIONS, inferSchema="true", multiLine="true")
    return spark.read.options(**opts).csv(folder)


def csv_directory_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A folder of headed CSV parts (one per task) read with reader options and the declared schema."""
    folder = fresh_folder(spark, "csv_directory_scan")
    storage.write_csv(_t(spark, data_dir), folder)
    return storage.read_csv(spark, folder, TELEMETRY_SCHEMA)


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry read from Parquet with its declared schema."""
    return _t(spark, data_dir)


_SYMBOLS = {operator.gt: ">", operator.lt: "<", operator.ge: ">=", operator.le: "<="}

# Threshold rules as a literal dimension: rule, input column, comparison and threshold.
RULE_ROWS = [(r.name, r.column, _SYMBOLS[r.op], float(r.threshold)) for r in FLAG_RULES]


def inline_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small literal rule table joined with how many readings each rule flags."""
    rules = spark.createDataFrame(RULE_ROWS, "rule string, column string, comparison string, threshold double")
    flagged = threshold_flags(_t(spark, data_dir)).agg(*[F.sum(r.name).alias(r.name) for r in FLAG_RULES])
    hits = flagged.select(
        F.inline(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).cast("bigint").alias("flagged_readings")) for r in FLAG_RULES]))
    )
    return rules.join(hits, "rule").select("rule", "column", "comparison", "threshold", "flagged_readings")


# ---------------------------------------------------------------- projections and filters

def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle, event time and speed of every reading."""
    return _t(spark, data_dir).select("vehicle_id", "event_time", "speed")


def derive_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace speed with its double form and append the event hour."""
    return _t(spark, data_dir).withColumns(
        {"speed": F.col("speed").cast("double"), "event_hour": F.hour("event_time")}
    )


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without diagnostics and position."""
    return _t(spark, data_dir).drop("diag", "lat", "lon")


def alias_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message id, speed and engine stress under report names."""
    t = _t(spark, data_dir)
    return t.select(
        F.col("msg_id").alias("message"),
        F.col("speed").alias("speed_kmh"),
        (F.col("engine_temp") * F.col("speed")).alias("engine_stress"),
    )


def filter_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overspeed readings (speed above 90)."""
    return _t(spark, data_dir).where(F.col("speed") > 90)


def filter_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with 40 < speed <= 80 (lower edge excluded, unlike ``between``)."""
    return _t(spark, data_dir).where((F.col("speed") > 40) & (F.col("speed") <= 80))


def filter_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings both overheating and low on fuel, filtered by predicate text."""
    return _t(spark, data_dir).where("engine_temp > 110 AND fuel_level < 20")


def threshold_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its three 0/1 threshold flags."""
    return threshold_flags(_t(spark, data_dir))


def speed_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's speed category."""
    return _t(spark, data_dir).select("msg_id", "speed", speed_category().alias("speed_category"))


def engine_stress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's engine temperature times speed."""
    return _t(spark, data_dir).select("msg_id", "engine_temp", "speed", engine_stress().alias("engine_stress"))


# ---------------------------------------------------------------- joins

def multi_key_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered reading with its vehicle's risk score for that event day: a join on (day, vehicle_id)."""
    telemetry, vehicles = _t(spark, data_dir), read_vehicles(spark, data_dir)
    daily = daily_vehicle_health(telemetry, vehicles).select("day", "vehicle_id", "raw_risk", "risk_score")
    daily = storage.stage_parquet(spark, daily, fresh_folder(spark, "daily_risk"))
    dated = telemetry.select("msg_id", "vehicle_id", "event_time", "speed", F.to_date("event_time").alias("day"))
    return dated.join(daily, ["day", "vehicle_id"]).select("msg_id", "vehicle_id", "event_time", "day", "speed", "raw_risk", "risk_score")


# ---------------------------------------------------------------- aggregates

def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of telemetry rows."""
    return _t(spark, data_dir).agg(F.count("*").alias("rows"))


def group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per vehicle id."""
    return _t(spark, data_dir).groupBy("vehicle_id").agg(F.avg("speed").alias("avg_speed"))


# Aggregation spec of the per-vehicle summary: measure column -> function, in output order.
SUMMARY_SPEC = {"speed": "avg", "fuel_level": "avg", "engine_temp": "max", "distance": "sum"}


def group_by_spec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the functions of a column-to-function map, named ``<fn>_<column>`` in map order."""
    aggs = [getattr(F, fn)(col).alias(f"{fn}_{col}") for col, fn in SUMMARY_SPEC.items()]
    return _t(spark, data_dir).groupBy("vehicle_id").agg(*aggs)


def group_multi_measure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (vehicle, event day): readings, mean speed and temperature, distance and fuel."""
    t = _t(spark, data_dir).withColumn("day", F.to_date("event_time"))
    return t.groupBy("vehicle_id", "day").agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.avg("engine_temp").alias("avg_engine_temp"),
        F.sum("distance").alias("distance"),
        F.sum("fuel_consumed").alias("fuel_consumed"),
    )


def group_flag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flagged by each threshold rule, per vehicle id."""
    flagged = threshold_flags(_t(spark, data_dir))
    return flagged.groupBy("vehicle_id").agg(*[F.sum(r.name).cast("bigint").alias(r.event_name) for r in FLAG_RULES])


def group_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle id: top and bottom speed, top temperature, lowest fuel level."""
    return _t(spark, data_dir).groupBy("vehicle_id").agg(
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        F.max("engine_temp").alias("max_engine_temp"),
        F.min("fuel_level").alias("min_fuel_level"),
    )


def group_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per vehicle id."""
    return _t(spark, data_dir).groupBy("vehicle_id").agg(F.count("*").alias("readings"))


def global_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide maxima as one row."""
    return _t(spark, data_dir).agg(F.max("speed").alias("max_speed"), F.max("engine_temp").alias("max_engine_temp"))


# ---------------------------------------------------------------- sorts and limits

def sort_descending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles by reading count, busiest first; ties by id (null last)."""
    counts = _t(spark, data_dir).groupBy("vehicle_id").agg(F.count("*").alias("readings"))
    return counts.orderBy(F.desc("readings"), F.asc_nulls_last("vehicle_id"))


def limit_rows_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n fastest readings, ordered first so the limit is repeatable (a top-k, not a full sort)."""
    return _t(spark, data_dir).orderBy(F.desc_nulls_last("speed"), F.asc("msg_id"), F.asc("received_at")).limit(n)


# ---------------------------------------------------------------- unions

def union_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived within 10 minutes, appended by position to the later ones: all readings again."""
    t = _t(spark, data_dir)
    late = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) > 600_000_000
    return t.where(~late).union(t.where(late))


def union_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two projections with columns in different orders appended by name."""
    t = _t(spark, data_dir)
    fast = t.where(F.col("speed") > 80).select("msg_id", "vehicle_id", "speed")
    hot = t.where(F.col("engine_temp") > 110).select("speed", "msg_id", "vehicle_id")
    return fast.unionByName(hot)


# ---------------------------------------------------------------- column functions

def literal_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged with a constant source and version."""
    return _t(spark, data_dir).select("msg_id", F.lit("telemetry").alias("source"), F.lit(1).alias("version"))


def case_when_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel status: 'low' below 20, 'full' from 80, otherwise 'ok'; unknown when null."""
    fuel = F.col("fuel_level")
    status = (
        F.when(fuel.isNull(), "unknown").when(fuel < 20, "low").when(fuel >= 80, "full").otherwise("ok")
    )
    return _t(spark, data_dir).select("msg_id", "fuel_level", status.alias("fuel_status"))


def arithmetic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reading arithmetic: speed in m/s, litres per km and more."""
    t = _t(spark, data_dir)
    return t.select(
        "msg_id",
        (F.col("speed") / F.lit(3.6)).alias("speed_mps"),
        F.try_divide(F.col("fuel_consumed"), F.col("distance")).alias("litres_per_km"),
        (F.col("engine_temp") - F.lit(90)).alias("temp_above_90"),
        (F.col("distance") + F.col("fuel_consumed")).alias("distance_plus_fuel"),
    )


def numeric_cast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed as double and latitude truncated to whole degrees."""
    t = _t(spark, data_dir)
    return t.select("msg_id", F.col("speed").cast("double").alias("speed"), F.col("lat").cast("int").alias("lat_degree"))


def floor_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed decile of every reading."""
    return _t(spark, data_dir).select("msg_id", F.floor(F.col("speed") / F.lit(10)).alias("speed_decile"))


def string_concat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reading key made of vehicle id and message id."""
    t = _t(spark, data_dir)
    return t.select("msg_id", F.concat(F.col("vehicle_id"), F.lit("_"), F.col("msg_id").cast("string")).alias("reading_key"))


def parse_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first field of each gateway line parsed as ``yyyy-MM-dd HH:mm:ss``; text that is not a time gives null."""
    lines = read_feed_lines(spark, data_dir)
    first = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1).getItem(0)
    parsed = F.try_to_timestamp(first, F.lit("yyyy-MM-dd HH:mm:ss")).cast(T.TimestampNTZType())
    return lines.select("line_id", first.alias("text"), parsed.alias("event_time"))


def timestamp_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the whole hours from its first to its last reading hour, both ends included."""
    spans = _t(spark, data_dir).groupBy("vehicle_id").agg(
        F.date_trunc("hour", F.min("event_time")).alias("first_hour"),
        F.date_trunc("hour", F.max("event_time")).alias("last_hour"),
    )
    hours = F.sequence(F.col("first_hour").cast("timestamp_ntz"), F.col("last_hour").cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    return spans.select("vehicle_id", hours.alias("hours"))


def array_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading and measure name: the three flagged measures as a long table."""
    names = F.array(F.lit("speed"), F.lit("engine_temp"), F.lit("fuel_level"))
    t = _t(spark, data_dir).select("msg_id", "speed", "engine_temp", "fuel_level", F.explode(names).alias("measure"))
    value = F.when(F.col("measure") == "speed", F.col("speed")).when(F.col("measure") == "engine_temp", F.col("engine_temp")).otherwise(F.col("fuel_level"))
    return t.select("msg_id", "measure", value.alias("value"))


def uniform_draw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed uniform draw of every reading."""
    return _t(spark, data_dir).select("msg_id", "received_at", message_uniform("draw").alias("u"))


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

INLINE_TABLE_SQL = """
WITH r(rule, "column", comparison, threshold) AS (VALUES ('is_overspeed', 'speed', '>', 90.0),
       ('is_low_fuel', 'fuel_level', '<', 20.0), ('is_overheat', 'engine_temp', '>', 110.0))
SELECT r.*, CAST(CASE rule WHEN 'is_overspeed' THEN (SELECT count(*) FILTER (WHERE speed > 90) FROM telemetry)
                          WHEN 'is_low_fuel' THEN (SELECT count(*) FILTER (WHERE fuel_level < 20) FROM telemetry)
                          ELSE (SELECT count(*) FILTER (WHERE engine_temp > 110) FROM telemetry) END AS BIGINT)
       AS flagged_readings
FROM r
"""

SELECT_COLUMNS_SQL = "SELECT vehicle_id, event_time, speed FROM telemetry"
DERIVE_COLUMNS_SQL = """
SELECT msg_id, vehicle_id, event_time, received_at, CAST(speed AS DOUBLE) AS speed, engine_temp, fuel_level, lat, lon,
       distance, fuel_consumed, diag, CAST(hour(event_time) AS INTEGER) AS event_hour FROM telemetry
"""
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (diag, lat, lon) FROM telemetry"
ALIAS_COLUMNS_SQL = "SELECT msg_id AS message, speed AS speed_kmh, engine_temp * speed AS engine_stress FROM telemetry"
FILTER_THRESHOLD_SQL = "SELECT * FROM telemetry WHERE speed > 90"
FILTER_RANGE_SQL = "SELECT * FROM telemetry WHERE speed > 40 AND speed <= 80"
FILTER_SQL_SQL = "SELECT * FROM telemetry WHERE engine_temp > 110 AND fuel_level < 20"
THRESHOLD_FLAGS_SQL = """
SELECT *, CASE WHEN speed > 90 THEN 1 ELSE 0 END AS is_overspeed, CASE WHEN fuel_level < 20 THEN 1 ELSE 0 END AS is_low_fuel,
       CASE WHEN engine_temp > 110 THEN 1 ELSE 0 END AS is_overheat FROM telemetry
"""
SPEED_CATEGORY_SQL = """
SELECT msg_id, speed, CASE WHEN speed < 40 THEN 'low' WHEN speed < 80 THEN 'medium' ELSE 'high' END AS speed_category
FROM telemetry
"""
ENGINE_STRESS_SQL = "SELECT msg_id, engine_temp, speed, engine_temp * speed AS engine_stress FROM telemetry"
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM telemetry"
GROUP_MEAN_SQL = "SELECT vehicle_id, avg(speed) AS avg_speed FROM telemetry GROUP BY vehicle_id"
GROUP_BY_SPEC_SQL = """
SELECT vehicle_id, avg(speed) AS avg_speed, avg(fuel_level) AS avg_fuel_level, max(engine_temp) AS max_engine_temp,
       sum(distance) AS sum_distance FROM telemetry GROUP BY vehicle_id
"""
GROUP_MULTI_MEASURE_SQL = """
SELECT vehicle_id, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings, avg(speed) AS avg_speed,
       avg(engine_temp) AS avg_engine_temp, sum(distance) AS distance, sum(fuel_consumed) AS fuel_consumed
FROM telemetry GROUP BY 1, 2
"""
GROUP_FLAG_COUNTS_SQL = """
SELECT vehicle_id, CAST(count(*) FILTER (WHERE speed > 90) AS BIGINT) AS overspeed_events,
       CAST(count(*) FILTER (WHERE fuel_level < 20) AS BIGINT) AS low_fuel_events,
       CAST(count(*) FILTER (WHERE engine_temp > 110) AS BIGINT) AS overheat_events
FROM telemetry GROUP BY vehicle_id
"""
GROUP_EXTREMES_SQL = """
SELECT vehicle_id, max(speed) AS max_speed, min(speed) AS min_speed, max(engine_temp) AS max_engine_temp,
       min(fuel_level) AS min_fuel_level FROM telemetry GROUP BY vehicle_id
"""
GROUP_COUNT_SQL = "SELECT vehicle_id, CAST(count(*) AS BIGINT) AS readings FROM telemetry GROUP BY vehicle_id"
GLOBAL_MAX_SQL = "SELECT max(speed) AS max_speed, max(engine_temp) AS max_engine_temp FROM telemetry"
SORT_DESCENDING_SQL = GROUP_COUNT_SQL
LIMIT_ROWS_SQL = "SELECT * FROM telemetry ORDER BY speed DESC NULLS LAST, msg_id, received_at LIMIT 20"
UNION_ALL_SQL = "SELECT * FROM telemetry"
UNION_BY_NAME_SQL = """
SELECT msg_id, vehicle_id, speed FROM telemetry WHERE speed > 80
UNION ALL SELECT msg_id, vehicle_id, speed FROM telemetry WHERE engine_temp > 110
"""
LITERAL_COLUMN_SQL = "SELECT msg_id, 'telemetry' AS source, 1 AS version FROM telemetry"
CASE_WHEN_SQL = """
SELECT msg_id, fuel_level, CASE WHEN fuel_level IS NULL THEN 'unknown' WHEN fuel_level < 20 THEN 'low'
       WHEN fuel_level >= 80 THEN 'full' ELSE 'ok' END AS fuel_status FROM telemetry
"""
ARITHMETIC_SQL = """
SELECT msg_id, speed / 3.6 AS speed_mps, fuel_consumed / nullif(distance, 0) AS litres_per_km,
       engine_temp - 90 AS temp_above_90, distance + fuel_consumed AS distance_plus_fuel FROM telemetry
"""
NUMERIC_CAST_SQL = "SELECT msg_id, CAST(speed AS DOUBLE) AS speed, CAST(trunc(lat) AS INTEGER) AS lat_degree FROM telemetry"
FLOOR_BUCKET_SQL = "SELECT msg_id, CAST(floor(speed / 10) AS BIGINT) AS speed_decile FROM telemetry"
STRING_CONCAT_SQL = """
SELECT msg_id, CASE WHEN vehicle_id IS NULL THEN NULL ELSE vehicle_id || '_' || CAST(msg_id AS VARCHAR) END AS reading_key
FROM telemetry
"""
PARSE_TIMESTAMP_SQL = r"""
SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',')[1] AS text,
       CAST(try_strptime(string_split(regexp_replace(line, '\r$', ''), ',')[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time
FROM feed_lines
"""
UNIFORM_DRAW_SQL = """
SELECT msg_id, received_at, (('0x' || substr(md5('42|draw|' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296) AS u
FROM telemetry
"""
MULTI_KEY_JOIN_SQL = """
WITH h AS (
  SELECT CAST(t.event_time AS DATE) AS day, t.vehicle_id,
         CAST(3 * count(*) FILTER (WHERE t.speed > 90) + 2 * count(*) FILTER (WHERE t.fuel_level < 20)
              + 3 * count(*) FILTER (WHERE t.engine_temp > 110) AS BIGINT) AS raw_risk
  FROM telemetry t JOIN fleet_vehicles v ON t.vehicle_id = v.vehicle_id GROUP BY 1, 2
), s AS (SELECT *, raw_risk / nullif(max(raw_risk) OVER (PARTITION BY day), 0) * 10 AS risk_score FROM h)
SELECT t.msg_id, t.vehicle_id, t.event_time, s.day, t.speed, s.raw_risk, s.risk_score
FROM telemetry t JOIN s ON CAST(t.event_time AS DATE) = s.day AND t.vehicle_id = s.vehicle_id
"""
TIMESTAMP_SEQUENCE_SQL = """
SELECT vehicle_id, generate_series(date_trunc('hour', min(event_time)), date_trunc('hour', max(event_time)), INTERVAL 1 HOUR)
       AS hours
FROM telemetry GROUP BY vehicle_id
"""
ARRAY_EXPLODE_SQL = """
SELECT msg_id, m.measure, CASE m.measure WHEN 'speed' THEN speed WHEN 'engine_temp' THEN engine_temp ELSE fuel_level END AS value
FROM telemetry, (VALUES ('speed'), ('engine_temp'), ('fuel_level')) AS m(measure)
"""
