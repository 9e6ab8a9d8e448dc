"""Declared schemas of the fleet tables and their readers.

Every reader passes the declared schema, so no job pays for type inference and
a file with drifted types fails at the scan instead of deep inside a report.
Tables are addressed as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY = "telemetry"
FLEET_VEHICLES = "fleet_vehicles"
FEED_LINES = "feed_lines"

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("engine_temp", T.IntegerType()),
        T.StructField("fuel_level", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("fuel_consumed", T.DoubleType()),
        T.StructField("diag", T.StringType()),
    ]
)

VEHICLES_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("plant", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("brand", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("purchase_year", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("driver_id", T.LongType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    TELEMETRY: TELEMETRY_SCHEMA,
    FLEET_VEHICLES: VEHICLES_SCHEMA,
    FEED_LINES: FEED_LINES_SCHEMA,
}

TELEMETRY_COLUMNS = TELEMETRY_SCHEMA.fieldNames()
VEHICLE_COLUMNS = VEHICLES_SCHEMA.fieldNames()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TELEMETRY)


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLEET_VEHICLES)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)
