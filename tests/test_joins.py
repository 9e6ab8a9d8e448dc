"""Join strategies: same rows, the requested physical join, salting spreads a hot key."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import joins
from fleetlens.operators.checks import same_rows
from fleetlens.plans import enrichment
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry, read_vehicles
from tests.conftest import canonical
from tests.fixtures import frames


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "salted"])
def test_strategies_return_the_same_rows(spark, small_dir, strategy):
    telemetry, vehicles = read_telemetry(spark, small_dir), read_vehicles(spark, small_dir)
    base = joins.enrich(telemetry, vehicles, strategy="auto")
    other = joins.enrich(telemetry, vehicles, strategy=strategy)
    assert other.columns == base.columns
    assert canonical(other.collect()) == canonical(base.collect())


def test_fixture_join_drops_null_unknown_and_case_variants(spark):
    telemetry, vehicles = frames(spark)
    joined = joins.enrich(telemetry, vehicles)
    assert sorted(r["msg_id"] for r in joined.collect()) == [1, 1, 2, 2, 3, 4, 5, 6, 7]


def test_broadcast_plan_never_shuffles_readings(spark, small_dir):
    df = joins.enrich(read_telemetry(spark, small_dir), read_vehicles(spark, small_dir), strategy="broadcast")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_broadcast_beyond_row_limit_is_refused(spark, small_dir):
    with pytest.raises(joins.TooLargeToBroadcast, match="more than 3"):
        joins.enrich(read_telemetry(spark, small_dir), read_vehicles(spark, small_dir), strategy="broadcast", max_broadcast_rows=3)


@pytest.mark.parametrize("strategy", ["merge", "salted"])
def test_shuffled_strategies_use_sort_merge(spark, small_dir, strategy):
    df = joins.enrich(read_telemetry(spark, small_dir), read_vehicles(spark, small_dir), strategy=strategy)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_salt_varies_within_one_vehicle(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir).where("vehicle_id = 'VH000000007'")
    salts = telemetry.select(joins.salt_column(2, ["msg_id", "received_at"]).alias("s")).groupBy("s").count().collect()
    assert {r["s"] for r in salts} == {0, 1}


def test_prepartitioned_forms_agree(spark, small_dir):
    telemetry, vehicles = read_telemetry(spark, small_dir), read_vehicles(spark, small_dir)
    laid = joins.prepartitioned(telemetry, 5)
    assert laid.rdd.getNumPartitions() == 5
    assert same_rows(joins.enrich(laid, vehicles), joins.enrich(laid, vehicles, strategy="broadcast"))


def test_join_of_stored_buckets_leaves_readings_in_place(spark, tmp_path):
    telemetry, vehicles = frames(spark)
    tables = len(spark.catalog.listTables())
    stored = storage.stage_buckets(spark, telemetry, str(tmp_path / "readings"), "vehicle_id", 5)
    assert len(spark.catalog.listTables()) == tables
    assert same_rows(stored, telemetry)
    joined = joins.enrich(joins.prepartitioned(stored, 5), vehicles, strategy="merge")
    assert plan_text(joined).count("Exchange hashpartitioning") == 1  # the registry's
    assert joined.rdd.getNumPartitions() == 5


def test_prepartitioned_job_never_shuffles_readings(spark, tmp_path, monkeypatch):
    for name, df in zip(("telemetry", "fleet_vehicles"), frames(spark)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    compared = []
    monkeypatch.setattr(enrichment, "same_rows", lambda plain, other: compared.append(plain) or same_rows(plain, other))
    enrichment.prepartitioned_enrich_join_job(spark, str(tmp_path))
    readings = compared[0]._jdf.queryExecution().analyzed().toString()
    assert "buckets_" in readings
    assert "Exchange hashpartitioning" not in plan_text(compared[0])


def test_same_rows_detects_a_missing_row(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    assert not same_rows(telemetry, telemetry.where(F.col("msg_id") != telemetry.first()["msg_id"]))
