"""Stream jobs on arrivals replayed from a small table, with a stop and a restart.

Each job's output is compared with the batch computation of the same result.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.quality import first_deliveries as batch_first
from fleetlens.sources.tables import read_telemetry, read_vehicles
from fleetlens.streaming import health, sources
from fleetlens.streaming.dedupe import land_first_deliveries, store_batch, unseen_first_deliveries
from fleetlens.streaming.time import as_instant
from tests.conftest import canonical, duck_for


def run_in_slices(spark, telemetry, start, slices=3):
    """Land equal spans of ``received_at`` one after the other; the job stops and restarts between them."""
    root = tempfile.mkdtemp(prefix="fleetlens-stream-")
    lo, hi = telemetry.agg(F.min("received_at"), F.max("received_at")).first()
    slice_of = F.width_bucket(*[F.unix_micros(as_instant(c)).cast("double") for c in (
        F.col("received_at"), F.lit(str(lo)).cast("timestamp_ntz"), F.lit(str(hi)).cast("timestamp_ntz"))], F.lit(slices))
    for i in range(1, slices + 2):
        telemetry.where(slice_of == i).write.parquet(f"{root}/landing/arrival-{i:03d}")
        stream = sources.telemetry_stream(spark, f"{root}/landing/*/*.parquet")
        start(stream, root).awaitTermination()
    return spark.read.parquet(f"{root}/out")


def to_sink(build):
    return lambda stream, root: sources.start(build(stream), f"{root}/out", f"{root}/ck")


def deduped(stream, root):
    return land_first_deliveries(stream, f"{root}/out", f"{root}/ck")


def alerted(vehicles):
    return lambda stream, root: health.land_alerts(stream, vehicles, f"{root}/out", f"{root}/messages", f"{root}/ck")


@pytest.fixture(scope="module")
def telemetry(spark, small_dir):
    return read_telemetry(spark, small_dir)


def test_ingest_lands_every_delivery_once(spark, telemetry):
    out = run_in_slices(spark, telemetry, to_sink(lambda s: s))
    assert canonical(out.collect()) == canonical(telemetry.collect())


def test_stream_dedupe_equals_batch(spark, telemetry):
    out = run_in_slices(spark, telemetry, deduped).select(*telemetry.columns)
    assert canonical(out.collect()) == canonical(batch_first(telemetry).collect())


def test_windowed_health_equals_sql(spark, telemetry, small_dir):
    vehicles = read_vehicles(spark, small_dir)
    out = run_in_slices(spark, telemetry, to_sink(lambda s: health.windowed_health(s, vehicles)))
    expected = duck_for(small_dir).execute(health.WINDOWED_HEALTH_SQL).fetchall()
    assert canonical(out.collect()) == canonical(expected)


def test_alerts_equal_sql(spark, telemetry, small_dir):
    vehicles = read_vehicles(spark, small_dir)
    out = run_in_slices(spark, telemetry, alerted(vehicles)).select(*health.ALERT_COLUMNS)
    expected = duck_for(small_dir).execute(health.ALERTS_SQL).fetchall()
    assert canonical(out.collect()) == canonical(expected)


def test_alerts_judge_the_first_delivery(spark):
    from tests.fixtures import VEHICLES, reading
    from fleetlens.sources.tables import TELEMETRY_SCHEMA, VEHICLES_SCHEMA

    # Made-up deliveries: message 100 is calm when first sent and its resend is fast; message 101 is fast twice.
    rows = [
        reading(100, "V1", 50, 90, 50, delay_s=1),
        reading(100, "V1", 95, 90, 50, delay_s=900),
        reading(101, "V2", 120, 90, 50, minutes=1, delay_s=1),
        reading(101, "V2", 120, 90, 50, minutes=1, delay_s=1200),
    ]
    telemetry = spark.createDataFrame(rows, TELEMETRY_SCHEMA)
    vehicles = spark.createDataFrame(VEHICLES, VEHICLES_SCHEMA)
    out = run_in_slices(spark, telemetry, alerted(vehicles)).collect()
    assert [(r["msg_id"], r["is_overspeed"]) for r in out] == [(101, 1)]


def test_late_file_loses_nothing_and_a_repeated_batch_adds_nothing(spark):
    from fleetlens.sources.tables import TELEMETRY_SCHEMA
    from tests.fixtures import reading

    # Made-up deliveries: the second file lands ten minutes behind the first and resends message 1.
    files = [
        [reading(1, "V1", 50, 90, 50, minutes=10), reading(2, "V1", 50, 90, 50, minutes=11)],
        [reading(3, "V2", 50, 90, 50, minutes=1), reading(1, "V1", 70, 90, 50, minutes=0)],
    ]
    root = tempfile.mkdtemp(prefix="fleetlens-stream-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TELEMETRY_SCHEMA).write.parquet(f"{root}/landing/{i}")
        deduped(sources.telemetry_stream(spark, f"{root}/landing/*/*.parquet"), root).awaitTermination()
    stored = spark.read.parquet(f"{root}/out")
    expected = [(1, 50), (2, 50), (3, 50)]
    assert sorted((r["msg_id"], r["speed"]) for r in stored.collect()) == expected

    last = stored.agg(F.max("batch")).first()[0]
    again = spark.createDataFrame(files[1], TELEMETRY_SCHEMA)
    store_batch(unseen_first_deliveries(again, stored, last), f"{root}/out", last)
    assert sorted((r["msg_id"], r["speed"]) for r in spark.read.parquet(f"{root}/out").collect()) == expected
