"""The day-partitioned health table: late arrivals recompute only the days they touch."""

import tempfile
from datetime import date

from pyspark.sql import functions as F

from fleetlens.plans import health
from fleetlens.sources.tables import read_telemetry, read_vehicles
from tests.conftest import canonical


def test_refresh_matches_full_recompute(spark, small_dir):
    telemetry, vehicles = read_telemetry(spark, small_dir), read_vehicles(spark, small_dir)
    cutoff = telemetry.agg(F.percentile_approx("received_at", 0.7)).first()[0]
    seen = telemetry.where(F.col("received_at") <= F.lit(cutoff))
    arrivals = telemetry.where(F.col("received_at") > F.lit(cutoff))
    folder = tempfile.mkdtemp(prefix="fleetlens-daily-") + "/table"
    health.write_daily_health(health.daily_vehicle_health(seen, vehicles), folder)
    untouched_before = spark.read.parquet(folder)
    touched = [r["day"] for r in arrivals.select(F.to_date("event_time").alias("day")).distinct().collect()]
    keep = canonical(untouched_before.where(~F.col("day").isin(touched)).select(*health.DAILY_COLUMNS).collect())
    health.refresh_daily_health(spark, telemetry, arrivals, vehicles, folder)
    after = spark.read.parquet(folder).select(*health.DAILY_COLUMNS)
    full = health.daily_vehicle_health(telemetry, vehicles).select(*health.DAILY_COLUMNS)
    assert canonical(after.collect()) == canonical(full.collect())
    assert canonical(after.where(~F.col("day").isin(touched)).collect()) == keep


def test_touched_days_reach_the_scan_as_time_ranges(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    days = [date(2025, 6, 3), date(2025, 6, 4), date(2025, 6, 9)]
    found = telemetry.where(health.within_days(days))
    assert found.count() == telemetry.where(F.to_date("event_time").isin(days)).count() > 0
    pushed = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters:")[1]
    # The plan's text is cut after the first range, which spans the two days in a row.
    assert "Or(And(GreaterThanOrEqual(event_time,2025-06-03T00:00),LessThan(event_time,2025-06-05T00:00))" in pushed
    assert telemetry.where(health.within_days([])).count() == 0
