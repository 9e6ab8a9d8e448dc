"""History, trips, engine and fault-code reports on small tables with edge cases, all made up for the test."""

from datetime import date, timedelta

import pytest

from fleetlens.plans import engines, history, usage
from fleetlens.sources.feed import READINGS_SCHEMA
from fleetlens.sources.tables import TELEMETRY_SCHEMA
from tests.fixtures import T0, frames, reading


def telemetry(spark, *rows):
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def line(line_id, vehicle_id, minutes, speed=50, seconds=0):
    return (line_id, "f.csv", line_id, T0 + timedelta(minutes=minutes, seconds=seconds), vehicle_id, speed, 80, None, 40.1, -3.2)


def lines(spark, *rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_gateway_readings_give_way_to_device_readings_of_the_same_interval(spark):
    vehicles = frames(spark)[1]
    devices = telemetry(spark, reading(1, "V1", 50, 80, 40, minutes=0), reading(2, " v2\t", 50, 80, 40, minutes=7), reading(3, "V9", 1, 1, 1), reading(4, None, 1, 1, 1))
    gateway = lines(
        spark,
        line(1, "V1", 4, seconds=59),  # the interval of message 1
        line(2, "V1", 5),  # the next interval
        line(3, "v1", 5),  # the same reading under another spelling
        line(4, "V2", 9),  # the interval of message 2
        line(5, "V3", 0), line(6, "V3", 0, speed=None), line(7, "V3", 0, speed=None), line(8, "V9", 0),
    )
    found = history.unified_readings(devices, gateway, vehicles).collect()
    assert sorted((r.source, r.source_id, r.vehicle_id) for r in found) == [
        ("device", 1, "V1"), ("device", 2, "V2"), ("gateway", 2, "V1"), ("gateway", 5, "V3"), ("gateway", 6, "V3"),
    ]
    again = devices.union(telemetry(spark, reading(1, "V1", 99, 99, 99, minutes=90, delay_s=9999)))
    repeated = gateway.union(lines(spark, line(90, "V1", 5), line(91, "V3", 0)))
    assert sorted(history.unified_readings(again, repeated, vehicles).collect()) == sorted(found)


def test_unified_history_replaces_earlier_output(spark, small_dir, odd_dir, tmp_path):
    table = f"{tmp_path}/history"
    history.unified_readings_job(spark, odd_dir, table)
    assert history.unified_readings_job(spark, small_dir, table).count() == history.unified_readings_job(spark, small_dir).count()


def test_last_device_reading_before_a_gateway_reading(spark):
    day = 24 * 60
    devices = telemetry(
        spark, reading(1, "V1", 40, 70, 9), reading(2, "V1", 45, None, 9, minutes=10), reading(3, "V1", 46, 71, 9, minutes=10),
        reading(4, "V1", 99, 99, 99, minutes=5 * day), reading(5, "v2", 1, 1, 1),
        reading(3, "V1", 0, 0, 0, minutes=11, delay_s=9999),
    )
    gateway = lines(spark, line(1, "V1", -1), line(2, "V1", 9, seconds=59), line(3, "V1", 10), line(4, "V1", 3 * day), line(5, "V2", 30), line(6, "V1", 6 * day))
    found = {r.line_id: r for r in history.gateway_device_check(gateway, devices).collect()}
    assert {k: r.msg_id for k, r in found.items()} == {1: None, 2: 1, 3: 3, 4: 3, 5: None, 6: 4}
    assert (found[2].age_seconds, found[2].speed_diff, found[2].engine_temp_diff, found[2].fuel_level_diff) == (599, 10, 10, None)
    assert found[4].age_seconds == (3 * day - 10) * 60 and found[1].age_seconds is None


def test_gateway_check_on_odd_rows(spark):
    day = 24 * 60
    devices = telemetry(
        spark, reading(1, "V1", 40, 70, 9), reading(1, "V1", 40, 70, 9), reading(2, "V1", 50, 70, 9, minutes=30),  # the day ends with a device reading
        reading(3, "V2", 60, 70, 9), reading(4, None, 70, 70, 9), reading(5, None, 70, 70, 9, minutes=-day),
    )
    gateway = lines(
        spark, line(1, "V1", 10), line(2, "V1", 10), line(3, "V1", 2 * day), line(4, "V1", 3 * day),  # days without a device reading
        line(5, "V2", 5), line(6, "V2", day, speed=None),  # the day ends with a line
        line(7, "V3", 0), line(8, None, 1), line(9, None, day),
    )
    found = {r.line_id: (r.msg_id, r.speed_diff) for r in history.gateway_device_check(gateway, devices).collect()}
    # Lines without a vehicle id have partners on the same day only.
    assert found == {1: (1, 10), 2: (1, 10), 3: (2, 0), 4: (2, 0), 5: (3, -10), 6: (3, None), 7: (None, None), 8: (4, -20), 9: (None, None)}
    assert history.gateway_device_check(gateway, devices.where("false")).where("msg_id is null").count() == 9
    assert history.gateway_device_check(gateway.where("false"), devices).count() == 0


def test_trips_end_after_more_than_half_an_hour(spark):
    vehicles = frames(spark)[1]
    midnight = 16 * 60  # rows start at 8 in the morning
    rows = [reading(k, "V1", 50 + k, 80, 40, minutes=m) for k, m in enumerate([0, 30, 60, 60])]  # gaps of exactly 30 minutes
    rows += [reading(10, "V1", 20, 80, 40, minutes=91, distance=None, fuel_consumed=None)]
    rows += [reading(20 + k, "V1", 30, 80, 40, minutes=midnight + m) for k, m in enumerate([-25, -5, 10])]
    rows += [reading(30, "V1", 10, 80, 40, minutes=75), reading(31, "V1", 201, 80, 40, minutes=75), reading(32, "V1", None, 80, 40, minutes=75)]
    rows += [reading(33, "V9", 50, 80, 40), reading(0, "V1", 50, 80, 40, minutes=75, delay_s=9999)]
    found = sorted(usage.vehicle_trips(telemetry(spark, *rows), vehicles).collect(), key=lambda r: r.trip_start)
    assert [((r.trip_start - T0).seconds // 60, r.trip_end - r.trip_start, r.readings, r.top_speed) for r in found] == [
        (0, timedelta(minutes=60), 4, 53), (91, timedelta(0), 1, 20), (midnight - 25, timedelta(minutes=35), 3, 30),
    ]
    assert found[0].total_distance == pytest.approx(6.0) and found[1].total_distance is None and found[1].total_fuel is None


def test_distance_per_litre_needs_both_values(spark):
    vehicles = frames(spark)[1]
    rows = [reading(1, "V1", 1, 1, 1, distance=10.0, fuel_consumed=2.0), reading(2, "V1", 1, 1, 1, distance=90.0, fuel_consumed=None),
            reading(1, "V1", 1, 1, 1, delay_s=99, distance=10.0, fuel_consumed=2.0), reading(3, "V2", 1, 1, 1, distance=None, fuel_consumed=0.0)]
    found = {r.vehicle_id: r for r in usage.distance_by_day(telemetry(spark, *rows), vehicles).collect()}
    assert (found["V1"].day, found["V1"].total_distance, found["V1"].km_per_litre) == (date(2025, 6, 1), 100.0, 5.0)
    assert (found["V2"].total_distance, found["V2"].total_fuel, found["V2"].km_per_litre) == (None, 0.0, None)


def test_excess_temperatures_cancel_out(spark, small_dir):
    found = engines.hot_running_vehicles_job(spark, small_dir).collect()
    assert len(found) > 10 and sum(r.readings * r.excess_temp for r in found) == pytest.approx(0, abs=1e-6)


def test_line_is_flat_when_speed_never_varies(spark):
    vehicles = frames(spark)[1]
    rows = telemetry(spark, reading(1, "V1", 50, 80, 1), reading(2, "V2", 50, 90, 1), reading(3, "V2", 201, 9, 1), reading(4, "V3", 5, 151, 1))
    sums = engines.speed_and_temperature_sums(rows, vehicles)
    assert {r.vehicle_id: (r.expected_temp, r.excess_temp) for r in engines.hot_running_vehicles(sums).collect()} == {"V1": (85.0, -5.0), "V2": (85.0, 5.0)}
    assert engines.hot_running_vehicles(sums.where("false")).count() == 0


def test_fault_codes_are_told_from_dumps(spark):
    vehicles = frames(spark)[1]
    diags = ["P0A1F; P0A1F ;C0012", "dump=P0A1F;p0a1f;P0A1;P0A1FF;;X0001", "\tU00FF\n", None, "C0012"]
    rows = [reading(k, "V1" if k < 3 else "V2", 1, 1, 1, diag=d) for k, d in enumerate(diags)] + [reading(9, "V9", 1, 1, 1, diag="B0001")]
    found = engines.fault_codes_by_model(telemetry(spark, *rows), vehicles).collect()
    # No model of these vehicles is a known label, so two share the plant's null model.
    assert sorted((r.plant, r.model, r.code, r.messages, r.vehicles, r.vehicle_share) for r in found) == [
        ("p1", None, "C0012", 2, 2, 1.0), ("p1", None, "P0A1F", 1, 1, 0.5), ("p1", None, "U00FF", 1, 1, 0.5),
    ]


def test_gateway_check_never_sorts_a_vehicles_whole_history(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large fleet
    try:
        plan = history.gateway_device_check_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("[vehicle_id" in line and "day" in line for line in joins)


def test_gateway_check_passes_over_the_readings_once(spark, small_dir):
    plan = history.gateway_device_check_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "gateway_partners" in plan and "telemetry.parquet" not in plan and "hashpartitioning(msg_id" not in plan
