"""Timing tables and storage jobs: shapes, laws and the Delta error."""

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import copies, enrichment, timing
from fleetlens.sources import storage
from fleetlens.sources.tables import read_telemetry


def test_join_strategy_timing_reports_every_variant(spark, small_dir):
    rows = {r["variant"]: r for r in timing.join_strategy_timing_job(spark, small_dir, runs=1).collect()}
    assert set(rows) == {"broadcast", "sort_merge", "prepartitioned", "salted"}
    assert len({r["rows"] for r in rows.values()}) == 1
    assert sum(r["fastest"] for r in rows.values()) >= 1
    assert all(r["seconds"] > 0 for r in rows.values())


@pytest.mark.parametrize("readings, partitions", [(1_000, 5), (2_500_001, 6)])
def test_prepartitioned_timing_join_gets_partitions_by_size(spark, tmp_path, monkeypatch, readings, partitions):
    vehicle = F.concat(F.lit("VH"), (F.col("id") % 1000).cast("string")).alias("vehicle_id")
    spark.range(readings).select(F.col("id").alias("msg_id"), vehicle).write.parquet(f"{tmp_path}/telemetry.parquet")
    spark.range(1_000).select(vehicle).write.parquet(f"{tmp_path}/fleet_vehicles.parquet")
    monkeypatch.setattr(timing, "compare", lambda spark, variants, runs: variants)
    variants = timing.join_strategy_timing_job(spark, str(tmp_path))
    assert variants["prepartitioned"].rdd.getNumPartitions() == partitions


def test_salting_timing_variants_agree(spark, small_dir):
    rows = {r["variant"]: r["rows"] for r in timing.salting_timing_job(spark, small_dir, runs=1).collect()}
    assert rows["skewed"] == rows["salted"]


def test_delta_job_fails_clearly_without_the_package(spark, small_dir):
    try:
        df = copies.telemetry_delta_write_job(spark, small_dir)
    except storage.FormatUnavailable as exc:
        assert "delta" in str(exc).lower()
    else:
        assert df.count() == read_telemetry(spark, small_dir).count()


def test_partition_profile_job_laws(spark, odd_dir):
    rows = enrichment.partition_profile_job(spark, odd_dir).collect()
    assert [r["partition_id"] for r in rows] == [0, 1, 2, 3, 4]
    assert sum(r["row_count"] for r in rows) == read_telemetry(spark, odd_dir).count()


@pytest.mark.parametrize("job", [copies.telemetry_storage_footprint_job])
def test_footprint_job_laws(spark, small_dir, job):
    rows = {r["format"]: r for r in job(spark, small_dir).collect()}
    assert set(rows) == {"csv", "parquet"}
    assert all(r["data_files"] > 0 for r in rows.values())
    assert rows["parquet"]["total_bytes"] < rows["csv"]["total_bytes"]
