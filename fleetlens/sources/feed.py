"""Ingest of raw gateway CSV export lines into typed readings.

Gateways export headed CSV files; the table ``feed_lines`` holds their lines
(``file_name``, ``line_no``, ``line``). Parsing is per line with built-in
expressions only, so it runs map-side in generated code with no shuffle.

Rules, in order:

1. Remove one trailing carriage return. Lines then empty or equal to the
   header text are skipped.
2. Split on commas; trim spaces around each field and remove one enclosing
   pair of double quotes.
3. A line is valid when it has exactly 7 fields, field 1 is a real calendar
   time ``yyyy-MM-dd HH:mm:ss``, field 2 is non-empty, fields 3-5 are empty or
   whole numbers (optional sign) within int range, and fields 6-7 are empty or
   decimal numbers. Otherwise it is quarantined with the first rule it breaks:
   ``field_count``, ``bad_timestamp``, ``missing_vehicle``, ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The header line of every gateway export.
FEED_HEADER = "timestamp,vehicle_id,speed,engine_temp,fuel_level,lat,lon"
FIELD_COUNT = 7

_TIMESTAMP_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_WHOLE_NUMBER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("engine_temp", T.IntegerType()),
        T.StructField("fuel_level", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
READINGS_COLUMNS = READINGS_SCHEMA.fieldNames()
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


def _clean(field: Column) -> Column:
    """Trim spaces around a field, then remove one enclosing pair of double quotes."""
    return F.regexp_replace(F.trim(field), r'^"(.*)"\z', "$1")


def _whole_ok(f: Column) -> Column:
    return (f == "") | (f.rlike(_WHOLE_NUMBER) & f.try_cast("int").isNotNull())


def _decimal_ok(f: Column) -> Column:
    return (f == "") | f.rlike(_DECIMAL)


def _timestamp(f: Column) -> Column:
    """A real calendar time written exactly ``yyyy-MM-dd HH:mm:ss``, as timestamp_ntz; else null."""
    parts = [F.substring(f, pos, length).cast("int") for pos, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    # The constructor would carry a 60th second over into the next minute.
    return F.when(f.rlike(_TIMESTAMP_SHAPE) & (F.substring(f, 18, 2) < "60"), F.try_make_timestamp_ntz(*parts))


def parse_feed_lines(feed_lines: DataFrame, header: str = FEED_HEADER) -> DataFrame:
    """Every line with ``outcome`` ('valid', 'quarantined', 'skipped'), its typed fields and reason.

    Built in steps so that each field is split and cleaned once per line; the
    rules then read the cleaned fields as plain columns.
    """
    text = feed_lines.withColumn("_text", F.regexp_replace(F.col("line"), r"\r\z", ""))
    split = text.withColumn("_fields", F.split(F.col("_text"), ",", -1))
    names = [f"_f{i}" for i in range(FIELD_COUNT)]
    cleaned = split.withColumns({n: _clean(F.get(F.col("_fields"), i)) for i, n in enumerate(names)})
    typed = cleaned.withColumns(
        {
            "_n": F.size("_fields"),
            "_ts": _timestamp(F.col("_f0")),
            "_numbers_ok": _whole_ok(F.col("_f2"))
            & _whole_ok(F.col("_f3"))
            & _whole_ok(F.col("_f4"))
            & _decimal_ok(F.col("_f5"))
            & _decimal_ok(F.col("_f6")),
            "_skip": (F.col("_text") == "") | (F.col("_text") == F.lit(header)),
        }
    )
    reason = (
        F.when(F.col("_n") != FIELD_COUNT, F.lit("field_count"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_f1") == "", F.lit("missing_vehicle"))
        .when(~F.col("_numbers_ok"), F.lit("bad_number"))
    )
    judged = typed.withColumn("reason", F.when(~F.col("_skip"), reason))
    return judged.select(
        "line_id",
        "file_name",
        "line_no",
        F.when(F.col("_skip"), F.lit("skipped"))
        .when(F.col("reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("quarantined"))
        .alias("outcome"),
        F.col("_ts").alias("event_time"),
        F.col("_f1").alias("vehicle_id"),
        *[F.when(F.col(n) != "", F.col(n).try_cast("int")).alias(c) for n, c in (("_f2", "speed"), ("_f3", "engine_temp"), ("_f4", "fuel_level"))],
        *[F.when(F.col(n) != "", F.col(n).try_cast("double")).alias(c) for n, c in (("_f5", "lat"), ("_f6", "lon"))],
        "line",
        "reason",
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == "valid").select(*READINGS_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == "quarantined").select(*QUARANTINE_COLUMNS)


def ingest(feed_lines: DataFrame, out_dir: str, header: str = FEED_HEADER) -> None:
    """Parse the lines once and store valid readings and quarantined lines side by side.

    One partitioned Parquet write: ``<out_dir>/outcome=valid`` holds typed
    readings, ``<out_dir>/outcome=quarantined`` the raw lines with reasons.
    Skipped lines (blank, header) are not stored.
    """
    parsed = parse_feed_lines(feed_lines, header).where(F.col("outcome") != "skipped")
    stored = parsed.select(
        *READINGS_COLUMNS,
        F.when(F.col("outcome") == "quarantined", F.col("line")).alias("line"),
        "reason",
        "outcome",
    )
    stored.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)


STORED_SCHEMA = T.StructType(
    [
        *READINGS_SCHEMA.fields,
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def read_ingested(spark, out_dir: str, outcome: str) -> DataFrame:
    """Read one side of an ingest folder ('valid' readings or 'quarantined' lines)."""
    df = spark.read.schema(STORED_SCHEMA).parquet(out_dir).where(F.col("outcome") == outcome)
    if outcome == "valid":
        return df.select(*READINGS_COLUMNS)
    return df.select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- the results as SQL (DuckDB dialect), for tests

_PARSED_LINES_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM feed_lines
), s AS (
  SELECT *, [regexp_replace(trim(p), '^"(.*)"$', '\1') FOR p IN string_split(text, ',')] AS fs
  FROM l WHERE text <> '' AND text <> 'timestamp,vehicle_id,speed,engine_temp,fuel_level,lat,lon'
), c AS (
  SELECT *,
    len(fs) = 7 AS count_ok,
    len(fs) = 7 AND regexp_full_match(fs[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(fs[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS ts_ok,
    len(fs) = 7 AND fs[2] <> '' AS vehicle_ok,
    len(fs) = 7
      AND list_bool_and([f = '' OR (regexp_full_match(f, '[+-]?\d+') AND TRY_CAST(f AS INTEGER) IS NOT NULL)
                         FOR f IN fs[3:5]])
      AND list_bool_and([f = '' OR regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)') FOR f IN fs[6:7]]) AS numbers_ok
  FROM s
)
SELECT *, CASE WHEN NOT count_ok THEN 'field_count' WHEN NOT ts_ok THEN 'bad_timestamp'
               WHEN NOT vehicle_ok THEN 'missing_vehicle' WHEN NOT numbers_ok THEN 'bad_number' END AS reason
FROM c
"""

INGEST_FEED_CSV_SQL = f"""
SELECT line_id, file_name, line_no, CAST(strptime(fs[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
       fs[2] AS vehicle_id, CAST(nullif(fs[3], '') AS INTEGER) AS speed, CAST(nullif(fs[4], '') AS INTEGER) AS engine_temp,
       CAST(nullif(fs[5], '') AS INTEGER) AS fuel_level, CAST(nullif(fs[6], '') AS DOUBLE) AS lat,
       CAST(nullif(fs[7], '') AS DOUBLE) AS lon
FROM ({_PARSED_LINES_SQL}) p WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no, line, reason FROM ({_PARSED_LINES_SQL}) p WHERE reason IS NOT NULL
"""
