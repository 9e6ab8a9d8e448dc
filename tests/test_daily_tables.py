"""Tables stored by day: a run replaces only its own days, a stream keeps them current across restarts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import health, spans
from fleetlens.sources import storage
from fleetlens.sources.tables import TELEMETRY_SCHEMA, read_telemetry, read_vehicles
from fleetlens.streaming import daily, sources
from tests.conftest import canonical
from tests.fixtures import frames, reading


def test_daily_health_job_replaces_only_its_days(spark, small_dir, tmp_path):
    table = f"{tmp_path}/daily"
    first = canonical(health.daily_vehicle_health_job(spark, small_dir, table).collect())
    telemetry, vehicles = frames(spark)
    late = telemetry.withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 2 DAY"))
    late.write.parquet(f"{tmp_path}/data/telemetry.parquet")
    vehicles.write.parquet(f"{tmp_path}/data/fleet_vehicles.parquet")
    after = canonical(health.daily_vehicle_health_job(spark, f"{tmp_path}/data", table).collect())
    touched = date(2025, 6, 3)
    assert [r for r in after if r[0] != touched] == [r for r in first if r[0] != touched]
    assert {r[1] for r in after if r[0] == touched} == {"V1", "V2", "V3"}


def test_stream_keeps_daily_health_current(spark, small_dir, tmp_path):
    telemetry, vehicles = read_telemetry(spark, small_dir), read_vehicles(spark, small_dir)
    half = F.lit(telemetry.agg(F.percentile_approx("received_at", 0.5)).first()[0])

    def run():
        stream = sources.telemetry_stream(spark, f"{tmp_path}/landing/*/*.parquet")
        daily.keep_daily_health(stream, vehicles, f"{tmp_path}/table", f"{tmp_path}/readings", f"{tmp_path}/checkpoint").awaitTermination()
        return canonical(spark.read.parquet(f"{tmp_path}/table").select(*health.DAILY_COLUMNS).collect())

    for name, rows in (("a", telemetry.where(F.col("received_at") <= half)), ("b", telemetry.where(F.col("received_at") > half))):
        rows.write.parquet(f"{tmp_path}/landing/{name}")
        found = run()
    assert found == canonical(health.daily_vehicle_health(telemetry, vehicles).select(*health.DAILY_COLUMNS).collect())
    assert run() == found  # a restart without arrivals changes nothing


def test_a_repeated_batch_counts_once(spark, tmp_path):
    rows = frames(spark)[0]
    for _ in range(2):
        days = daily.store_arrivals(rows, f"{tmp_path}/readings", 7)
    assert len(days) == 1 and spark.read.parquet(f"{tmp_path}/readings").count() == rows.count()


def test_use_in_spans_is_close_to_exact_counts(spark, small_dir):
    telemetry, vehicles = read_telemetry(spark, small_dir), read_vehicles(spark, small_dir)
    used = telemetry.join(vehicles, "vehicle_id", "left_semi").select(F.to_date("event_time").alias("day"), "vehicle_id", "speed").toPandas()
    found = spans.fleet_use_by_span_job(spark, small_dir).collect()
    assert len(found) == 3 * used.day.nunique() and {r.span_days for r in found} == {1, 7, 30}
    for r in found:
        ages = used.day.map(lambda day, last=r.last_day: (last - day).days)
        span = used[(ages >= 0) & (ages < r.span_days)]
        assert abs(r.vehicles - span.vehicle_id.nunique()) <= 0.05 * span.vehicle_id.nunique()
        speeds = span.speed.dropna()
        for value, q in ((r.speed_p50, 0.5), (r.speed_p95, 0.95)):
            assert (speeds < value).mean() <= q + 0.01 and (speeds <= value).mean() >= q - 0.01


def test_days_without_speeds_and_own_spans(spark, tmp_path):
    vehicles = frames(spark)[1]
    rows = [reading(1, "V1", None, 1, 1), reading(2, "V1", 40, 1, 1, minutes=1440), reading(3, "V2", None, 1, 1, minutes=1440)]
    storage.replace_days(spans.daily_summaries(spark.createDataFrame(rows, TELEMETRY_SCHEMA), vehicles), f"{tmp_path}/use")
    asked = spark.createDataFrame(
        [("a", date(2025, 6, 1), date(2025, 6, 1)), ("b", date(2025, 5, 1), date(2025, 7, 1)), ("c", date(2025, 7, 1), date(2025, 7, 9))],
        "name string, first_day date, last_day date",
    )
    found = {r.name: (r.vehicles, r.speed_p50, r.speed_p95) for r in spans.use_in_spans(spark.read.parquet(f"{tmp_path}/use"), asked).collect()}
    assert found == {"a": (1, None, None), "b": (2, pytest.approx(40.0), pytest.approx(40.0))}
