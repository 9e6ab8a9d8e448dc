"""Storage round trips with awkward values, overwrite, two-file writes and footprints."""

import os
import tempfile
from datetime import datetime

import pytest

from fleetlens.sources import storage
from fleetlens.sources.tables import TELEMETRY_SCHEMA, read_telemetry
from tests.conftest import canonical
from tests.fixtures import reading


def awkward_rows():
    # Values made up for the test: spaces, quotes, commas, line breaks, long text, microseconds.
    return [
        reading(1, " V1", 10, 90, 50, diag="  "),
        reading(2, "V1 ", None, None, None, diag='P0100;"quoted",comma'),
        reading(3, "  ", 5, 5, 5, diag="line one\nline two"),
        reading(4, None, 255, -1, 127, diag="x" * 7000),
        reading(5, "V2", 1, 2, 3, lat=None, lon=None, distance=0.1 + 0.2),
        reading(6, "V2", 1, 2, 3, received_at=datetime(2025, 6, 1, 8, 0, 0, 123456)),
        reading(6, "V2", 1, 2, 3, received_at=datetime(2025, 6, 1, 8, 0, 0, 123456)),
    ]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(awkward_rows(), TELEMETRY_SCHEMA)
    folder = tempfile.mkdtemp(prefix="fleetlens-csv-")
    storage.write_csv(df, folder)
    storage.write_csv(df, folder)
    back = storage.read_csv(spark, folder, TELEMETRY_SCHEMA)
    assert canonical(back.collect()) == canonical(df.collect())


def test_csv_files_stay_small_however_many_rows_a_task_writes(spark):
    folder = tempfile.mkdtemp(prefix="fleetlens-csv-")
    df = spark.range(0, storage.CSV_ROWS_PER_FILE * 2 + 1, 1, 1)
    storage.write_csv(df, folder)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 3
    assert storage.read_csv(spark, folder, df.schema).distinct().count() == df.count()


def test_parquet_overwrite_leaves_one_copy(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="fleetlens-pq-")
    storage.write_parquet(telemetry, folder)
    storage.write_parquet(telemetry, folder)
    assert storage.read_parquet(spark, folder, TELEMETRY_SCHEMA).count() == telemetry.count()


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_write_in_two_files(spark, small_dir, partitions):
    telemetry = read_telemetry(spark, small_dir)
    df = telemetry.coalesce(1) if partitions == 1 else telemetry.repartition(partitions)
    folder = tempfile.mkdtemp(prefix="fleetlens-two-")
    storage.write_in_files(df, folder, files=2)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 2
    assert storage.read_parquet(spark, folder, TELEMETRY_SCHEMA).count() == telemetry.count()


def test_two_files_hold_rows_when_only_one_partition_does(spark):
    df = spark.range(0, 40, 1, 4).where("id < 10")
    folder = tempfile.mkdtemp(prefix="fleetlens-two-")
    storage.write_in_files(df, folder, files=2)
    files = [f"{folder}/{f}" for f in os.listdir(folder) if f.startswith("part-")]
    assert [spark.read.parquet(f).count() for f in files] == [5, 5]


def test_csv_keeps_empty_strings_and_nulls_apart(spark):
    folder = tempfile.mkdtemp(prefix="fleetlens-csv-")
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id int, name string")
    storage.write_csv(df, folder)
    assert sorted(map(tuple, storage.read_csv(spark, folder, df.schema).collect())) == [(1, ""), (2, None), (3, "x")]


def test_footprint_matches_files_on_disk(spark, small_dir):
    telemetry = read_telemetry(spark, small_dir)
    csv_dir, pq_dir = tempfile.mkdtemp(prefix="fleetlens-fc-"), tempfile.mkdtemp(prefix="fleetlens-fp-")
    storage.write_csv(telemetry, csv_dir)
    storage.write_parquet(telemetry, pq_dir)
    rows = {r["format"]: r for r in storage.footprint(spark, csv_dir, "csv").unionByName(storage.footprint(spark, pq_dir, "parquet")).collect()}
    for label, folder in (("csv", csv_dir), ("parquet", pq_dir)):
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert rows[label]["data_files"] == len(files)
        assert rows[label]["total_bytes"] == sum(os.path.getsize(os.path.join(folder, f)) for f in files)
    assert rows["parquet"]["total_bytes"] < rows["csv"]["total_bytes"]


def test_delta_missing_is_a_clear_error(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="fleetlens-delta-")
    try:
        storage.write_delta(read_telemetry(spark, small_dir), folder + "/t")
    except storage.FormatUnavailable as exc:
        assert "delta" in str(exc).lower()
        assert not os.path.exists(folder + "/t") or not any(f.startswith("part-") for f in os.listdir(folder + "/t"))
    else:
        assert storage.read_delta(spark, folder + "/t").count() == read_telemetry(spark, small_dir).count()
