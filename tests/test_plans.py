"""Physical plans: filters reach the scan, only needed columns are read, no Python evaluation in batch reports."""

import pytest

from fleetlens.plans import health, quality, speed, table_ops
from fleetlens.sources.tables import read_telemetry
from tests.conftest import canonical

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fast_speed_filter_is_pushed_and_columns_pruned(spark, small_dir):
    plan = executed(speed.fast_speed_by_model_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(speed), GreaterThan(speed,60)" in plan
    assert "ReadSchema: struct<vehicle_id:string,speed:int>" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, small_dir):
    plan = executed(health.vehicle_health(read_telemetry(spark, small_dir), spark.read.parquet(f"{small_dir}/fleet_vehicles.parquet")))
    assert "partial_sum" in plan and "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [
        speed.fast_speed_by_model_job,
        health.normalized_risk_job,
        health.daily_vehicle_health_job,
        speed.quantile_speed_bands_job,
        quality.validate_telemetry_job,
        quality.orphan_readings_job,
        table_ops.multi_key_join_job,
    ],
    ids=lambda j: j.__name__,
)
def test_batch_reports_stay_in_the_jvm(spark, small_dir, job):
    plan = executed(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_replication_keeps_means(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    replicated = speed.vehicle_averages(speed.replicated_features(telemetry))
    direct = speed.vehicle_averages(telemetry)
    assert canonical(replicated.collect()) == canonical(direct.collect())
