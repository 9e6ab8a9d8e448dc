"""Keyed draws and generated tables: repeatable, partition-independent, right sizes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.draws import bulk_uniform, keyed_uniform, tick_text
from fleetlens.operators import synthesis
from fleetlens.operators.replicate import replicate, replicate_tagged
from fleetlens.plans.synthetic import MONTH_CSV_OPTIONS, MONTH_READINGS_SCHEMA
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles
from tests.conftest import canonical


def test_known_draw_value(spark):
    value = spark.range(1).select(keyed_uniform("x", F.lit(7)).alias("u")).first()["u"]
    assert value == pytest.approx(0.8981627731118351, abs=1e-15)


def test_draws_do_not_depend_on_partitioning(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    one = synthesis.keyed_sample(telemetry.coalesce(1))
    many = synthesis.keyed_sample(telemetry.repartition(7))
    assert canonical(one.collect()) == canonical(many.collect())


def test_deliveries_of_a_message_share_draws(spark, odd_dir):
    telemetry = read_telemetry(spark, odd_dir)
    moved = synthesis.inject_hot_key(telemetry.withColumn("_orig", F.col("vehicle_id")), 0.3)
    decided = moved.withColumn(
        "_moved", (F.col("vehicle_id") == "VH000000007") & ~F.col("_orig").eqNullSafe(F.lit("VH000000007"))
    )
    per_msg = decided.where(~F.col("_orig").eqNullSafe(F.lit("VH000000007"))).groupBy("msg_id").agg(
        F.countDistinct("_moved").alias("choices")
    )
    assert per_msg.where("choices > 1").count() == 0


def test_hot_key_rate_is_an_overwrite_probability(spark, medium_dir):
    telemetry = read_telemetry(spark, medium_dir)
    total = telemetry.count()
    own = telemetry.where("vehicle_id = 'VH000000007'").count()
    hot = synthesis.inject_hot_key(telemetry, 0.3).where("vehicle_id = 'VH000000007'").count()
    expected = 0.3 * total + 0.7 * own
    assert abs(hot - expected) < 0.03 * total


def test_grid_sizes_and_ends(spark, small_dir):
    vehicles = read_vehicles(spark, small_dir)
    grid = synthesis.time_grid(vehicles)
    n = vehicles.count()
    assert grid.count() == 2593 * n
    ends = grid.agg(F.min("event_time").alias("a"), F.max("event_time").alias("b")).first()
    assert str(ends["a"]) == "2025-06-01 00:00:00" and str(ends["b"]) == "2025-06-10 00:00:00"
    month = synthesis.month_readings(vehicles)
    assert month.count() == 8640 * n
    assert str(month.agg(F.max("timestamp")).first()[0]) == "2025-06-30 23:55:00"


def test_grid_readings_copies_share_measures(spark, small_dir):
    vehicles = read_vehicles(spark, small_dir).limit(2)
    grid = synthesis.grid_readings(vehicles)
    assert grid.count() == 2 * 2593 * 32
    shared = grid.groupBy("vehicle_id", "event_time").agg(F.countDistinct("engine_temp").alias("t"))
    assert shared.where("t > 1").count() == 0
    spikes = grid.where("speed != floor(speed)").count() / grid.count()
    assert 0.03 < spikes < 0.07


def test_replication_counts(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    n = telemetry.count()
    tagged = replicate_tagged(telemetry)
    assert tagged.count() == 21 * n
    tags = {r["dup_id"]: r["count"] for r in tagged.groupBy("dup_id").count().collect()}
    assert tags[0] == 2 * n and all(tags[i] == n for i in range(1, 20))
    assert replicate(telemetry, 32).count() == 32 * n


def test_city_shares_follow_weights(spark):
    vehicles = spark.range(20000).select(F.concat(F.lit("VH"), F.col("id").cast("string")).alias("vehicle_id"))
    shares = {r["city"]: r["count"] / 20000 for r in synthesis.assign_city_region(vehicles).groupBy("city").count().collect()}
    assert shares["Bangalore"] == pytest.approx(0.30, abs=0.02)
    assert shares["Mumbai"] == pytest.approx(0.42, abs=0.02)
    assert shares["Delhi"] == pytest.approx(0.28, abs=0.02)


def test_driver_ids_unique_across_partitions(spark, small_dir):
    ids = synthesis.assign_driver_ids(read_vehicles(spark, small_dir).repartition(5))
    assert ids.select("driver_id").distinct().count() == ids.count()
    assert ids.where("driver_id is null").count() == 0


def test_expand_registry_keeps_keys_unique(spark, small_dir):
    expanded = synthesis.expand_registry(read_vehicles(spark, small_dir), 20)
    assert expanded.select("vehicle_id").distinct().count() == expanded.count() == 20 * read_vehicles(spark, small_dir).count()


def test_expansion_is_spread_over_partitions(spark, small_dir):
    vehicles = read_vehicles(spark, small_dir).coalesce(1)
    spread = synthesis.spread_for_expansion(vehicles, factor=2593 * 32, rows_per_partition=100_000)
    assert spread.rdd.getNumPartitions() == -(-vehicles.count() * 2593 * 32 // 100_000)
    assert sorted(r["vehicle_id"] for r in spread.collect()) == sorted(r["vehicle_id"] for r in vehicles.collect())


def test_bulk_draws_equal_single_ones(spark):
    # Texts made up for the test: no text, null, letters of several bytes, and lengths around the edge of a hash block.
    texts = ["", None, "VH000000007", "caf\u00e9", *["x" * n for n in (44, 45, 46, 47, 48, 110, 111, 300)]]
    df = spark.createDataFrame([(t, 7) for t in texts], "name string, n int")
    both = df.select(keyed_uniform("speed", "name", "n").alias("a"), bulk_uniform("speed", "name", "n").alias("b")).collect()
    assert [r["a"] for r in both] == [r["b"] for r in both]


def test_bulk_draws_of_several_tags_equal_single_ones(spark):
    # Made up for the test: null and repeated keys, and a tag that pushes some texts over the edge of a hash block.
    df = spark.createDataFrame([("VH1", 7), ("VH1", 7), (None, 7), (None, None), ("x" * 45, 7), ("", None)], "name string, n int")
    tags = ["speed", "a_longer_tag"]
    both = df.select(F.struct(*[keyed_uniform(tag, "name", "n").alias(tag) for tag in tags]).alias("a"), bulk_uniform(tags, "name", "n").alias("b"))
    assert all(r["a"] == r["b"] for r in both.collect())


def test_bulk_draws_write_timestamps_as_ticks(spark):
    times = ["1969-12-31 23:59:59.5", "2025-06-01 00:00:00", "2025-06-01 00:05:00.25", "2025-06-01 00:05:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    for kind in ("timestamp_ntz", "timestamp"):
        at = df.select(F.col("t").cast(kind).alias("t"))
        both = at.select(keyed_uniform("speed", tick_text("t")).alias("a"), bulk_uniform("speed", "t").alias("b")).collect()
        assert [r["a"] for r in both] == [r["b"] for r in both]
    # Only empty texts in a batch.
    empty = spark.range(3).select(keyed_uniform("x", F.lit("")).alias("a"), bulk_uniform("x", F.substring(F.col("id").cast("string"), 9, 1)).alias("b"))
    assert all(r["a"] == r["b"] for r in empty.collect())


def test_grid_measures_are_drawn_in_bulk(spark, small_dir):
    grid = synthesis.time_grid(read_vehicles(spark, small_dir))
    plan = synthesis.correlated_engine_temp(synthesis.uniform_measures(grid))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "md5(" not in plan


def test_grid_measures_share_one_python_call(spark, small_dir):
    grid = synthesis.time_grid(read_vehicles(spark, small_dir))
    plan = synthesis.uniform_measures(grid)._jdf.queryExecution().executedPlan().toString()
    (calls,) = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert calls.count("draw(") == 1


def test_month_csv_takes_a_third_of_its_text(spark, small_dir):
    vehicles = read_vehicles(spark, small_dir).limit(3)
    folder = tempfile.mkdtemp(prefix="fleetlens-month-")
    storage.write_csv(synthesis.month_readings(vehicles), folder, MONTH_CSV_OPTIONS)
    back = storage.read_csv(spark, folder, MONTH_READINGS_SCHEMA, MONTH_CSV_OPTIONS, multi_line=False)
    assert back.count() == 3 * 8640
    text_bytes = 3 * 8640 * len("2025-06-01 00:05:00,VH000000007,57,97,63,13.45123,77.91234\n")
    assert sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder)) < text_bytes / 3
