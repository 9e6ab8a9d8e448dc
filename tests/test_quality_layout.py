"""Deduplication, validation, delay buckets, partition layout and held tables."""

from pyspark.sql import functions as F

from fleetlens.operators import layout, quality
from fleetlens.operators.synthesis import inject_hot_key
from fleetlens.plans import enrichment
from fleetlens.sources.tables import read_telemetry, read_vehicles
from tests.conftest import canonical
from tests.fixtures import frames


def test_dedupe_keeps_first_delivery_and_is_idempotent(spark, odd_dir):
    telemetry = read_telemetry(spark, odd_dir)
    once = quality.first_deliveries(telemetry)
    assert once.count() == telemetry.select("msg_id").distinct().count()
    assert canonical(quality.first_deliveries(once).collect()) == canonical(once.collect())
    earliest = telemetry.groupBy("msg_id").agg(F.min("received_at").alias("received_at"))
    assert once.join(earliest, ["msg_id", "received_at"], "left_anti").count() == 0


def test_dedupe_plan_limits_groups_before_the_shuffle(spark, small_dir):
    df = quality.first_deliveries(read_telemetry(spark, small_dir))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_validate_on_fixture(spark):
    telemetry, vehicles = frames(spark)
    checks = {r["check"]: r["failed_rows"] for r in quality.validate(telemetry, vehicles).collect()}
    assert checks["null_vehicle"] == 1
    assert checks["unknown_vehicle"] == 2
    assert checks["repeat_delivery"] == 2
    assert checks["late_arrival"] == 0
    assert len(checks) == 8


def test_orphans_and_normalised_match(spark):
    telemetry, vehicles = frames(spark)
    rows = {r["msg_id"]: (r["reason"], r["normalised_match"]) for r in quality.orphan_readings(telemetry, vehicles).collect()}
    assert rows == {8: ("unregistered", False), 9: ("null_vehicle", False), 10: ("unregistered", True)}


def test_silent_vehicles(spark):
    telemetry, vehicles = frames(spark)
    assert [r["vehicle_id"] for r in quality.silent_vehicles(telemetry, vehicles).collect()] == ["V4"]


def test_late_buckets_always_six(spark):
    telemetry, _ = frames(spark)
    rows = {r["bucket"]: r for r in quality.late_arrival_profile(telemetry).collect()}
    assert len(rows) == 6
    assert rows["<1m"]["readings"] == 11 and rows["10m-1h"]["readings"] == 1
    assert rows["10m-1h"]["max_delay_seconds"] == 600 and rows[">=24h"]["max_delay_seconds"] is None


def test_repartition_puts_each_vehicle_in_one_partition(spark, small_dir):
    laid = layout.repartition_by_key(read_telemetry(spark, small_dir), 5)
    assert laid.rdd.getNumPartitions() == 5
    tagged = laid.withColumn("pid", F.spark_partition_id())
    spread = tagged.groupBy("vehicle_id").agg(F.countDistinct("pid").alias("p"))
    assert spread.where("p > 1").count() == 0


def test_packed_repartition_keeps_rows_and_evens_partitions(spark):
    vehicle = F.when(F.col("id") % 10 == 0, "busy").when(F.col("id") % 10 > 1, (F.col("id") % 997).cast("string"))
    many = spark.range(20_000).select(F.col("id").alias("msg_id"), vehicle.alias("vehicle_id"))
    telemetry, _ = frames(spark)
    for df in (telemetry, telemetry.where("msg_id < 0"), many):
        laid = layout.repartition_by_key(df, 5, packed=True)
        assert laid.dtypes == df.dtypes and laid.rdd.getNumPartitions() == 5
        assert canonical(laid.collect()) == canonical(df.collect())
        tagged = laid.withColumn("pid", F.spark_partition_id())
        spread = tagged.groupBy("vehicle_id").agg(F.countDistinct("pid").alias("p"))
        assert spread.where("p > 1").count() == 0
    rows = [r["row_count"] for r in layout.partition_profile(spark, laid, 5).collect()]
    assert max(rows) < 1.02 * sum(rows) / 5


def test_vehicle_layout_shuffles_packed_rows(spark, tmp_path):
    frames(spark)[0].write.parquet(f"{tmp_path}/telemetry.parquet")
    laid = enrichment.repartition_by_vehicle_job(spark, str(tmp_path))
    plan = laid._jdf.queryExecution().executedPlan().toString()
    (exchange,) = [line for line in plan.splitlines() if "Exchange" in line]
    assert "vehicle_id" not in exchange and "MapInArrow" in plan.split(exchange)[1]


def test_partition_profile_reports_empty_partitions(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    skewed = inject_hot_key(telemetry, 0.7)
    profile = layout.partition_profile(spark, layout.repartition_by_key(skewed, 5), 5).collect()
    assert [r["partition_id"] for r in profile] == [0, 1, 2, 3, 4]
    assert sum(r["row_count"] for r in profile) == telemetry.count()
    hot = skewed.where("vehicle_id = 'VH000000007'").count()
    assert max(r["row_count"] for r in profile) >= hot
    one = layout.partition_profile(spark, layout.repartition_by_key(telemetry.where("vehicle_id = 'VH000000007'"), 5), 5)
    assert sorted(r["row_count"] == 0 for r in one.collect()) == [False, True, True, True, True]


def test_held_releases_the_cache(spark, small_dir):
    df = read_telemetry(spark, small_dir).groupBy("vehicle_id").count()
    with layout.held(df) as kept:
        kept.count()
        assert kept.is_cached
    assert not df.is_cached


def test_orphan_readings_scan_telemetry_once_without_a_shuffle(spark, medium_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # below the size of telemetry
    try:
        found = quality.orphan_readings(read_telemetry(spark, medium_dir), read_vehicles(spark, medium_dir))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("telemetry.parquet") == 1
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
