"""Health, risk and speed reports on the edge-case fixture, including zero maxima."""

import pytest

from fleetlens.functions.features import reading_features
from fleetlens.plans import health, speed
from tests.fixtures import frames


def by_key(df, key="vehicle_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_thresholds_are_strict_and_nulls_never_flag(spark):
    telemetry, _ = frames(spark)
    rows = {r["msg_id"]: r for r in reading_features(telemetry).collect()}
    assert (rows[1]["is_overspeed"], rows[1]["is_overheat"], rows[1]["is_low_fuel"]) == (1, 1, 1)
    assert (rows[2]["is_overspeed"], rows[2]["is_overheat"], rows[2]["is_low_fuel"]) == (0, 0, 0)
    assert rows[6]["is_overheat"] == 0 and rows[6]["is_low_fuel"] == 0
    assert rows[7]["speed_category"] == "high"
    assert rows[5]["speed_category"] == "medium" and rows[6]["speed_category"] == "low"
    assert rows[7]["engine_stress"] is None


def test_vehicle_health_counts_every_delivery(spark):
    telemetry, vehicles = frames(spark)
    h = by_key(health.vehicle_health(telemetry, vehicles))
    assert set(h) == {"V1", "V2", "V3"}
    assert h["V1"]["overspeed_events"] == 2  # the resend of message 1 counts too
    assert h["V3"]["avg_engine_temp"] == pytest.approx(75.0)
    assert h["V3"]["avg_speed"] == pytest.approx(39.5)


def test_weighted_and_normalised_risk(spark):
    telemetry, vehicles = frames(spark)
    scored = by_key(health.normalized_risk(health.weighted_risk(health.vehicle_health(telemetry, vehicles))))
    assert scored["V1"]["raw_risk"] == 16 and scored["V2"]["raw_risk"] == 4 and scored["V3"]["raw_risk"] == 0
    assert scored["V1"]["risk_score"] == pytest.approx(10.0)
    assert scored["V2"]["risk_score"] == pytest.approx(2.5)
    risky = health.risky_vehicles(health.normalized_risk(health.weighted_risk(health.vehicle_health(telemetry, vehicles))))
    assert [r["vehicle_id"] for r in risky.collect()] == ["V1"]


def test_zero_maximum_gives_null_scores_and_no_error(spark):
    telemetry, vehicles = frames(spark)
    calm = telemetry.where("msg_id in (5, 6, 7)")
    scored = health.normalized_risk(health.weighted_risk(health.vehicle_health(calm, vehicles)))
    assert [r["risk_score"] for r in scored.collect()] == [None]
    assert health.risky_vehicles(scored).count() == 0
    summary = health.plant_model_summary(calm, vehicles)
    assert [r["health_score"] for r in health.plant_model_score(summary).collect()] == [None]


def test_plant_model_score_lower_is_worse(spark):
    telemetry, vehicles = frames(spark)
    scores = {(r["plant"], r["model"]): r["health_score"] for r in health.plant_model_score(health.plant_model_summary(telemetry, vehicles)).collect()}
    assert scores[("p1", "m1")] == pytest.approx(0.0)
    assert scores[("p1", "m2")] == pytest.approx(100 - 50 * 85 / 110.5)


def test_intervention_ranking_breaks_ties_by_id(spark):
    telemetry, vehicles = frames(spark)
    ranked = health.intervention_ranking(health.normalized_risk(health.weighted_risk(health.vehicle_health(telemetry, vehicles))), k=2)
    assert [(r["rank"], r["vehicle_id"]) for r in ranked.collect()] == [(1, "V1"), (2, "V2")]


def test_fast_speed_by_model_excludes_threshold(spark):
    telemetry, vehicles = frames(spark)
    rows = {r["model"]: r["avg_speed"] for r in speed.fast_speed_by_model(telemetry, vehicles).collect()}
    # m1: 91, 90 and their repeated deliveries; m2: 80 only (60 is not above the threshold).
    assert rows == {"m1": pytest.approx(90.5), "m2": pytest.approx(80.0)}


def test_band_counts_keep_empty_bands(spark):
    telemetry, vehicles = frames(spark)
    # V1 averages 90.5 (high), V3 39.5 (low); V2 is left out so medium is empty.
    profile = speed.vehicle_city_profile(telemetry.where("vehicle_id <> 'V2'"), vehicles)
    bands = {r["band"]: r["vehicles"] for r in speed.fixed_speed_bands(profile).collect()}
    assert bands == {"low": 1, "medium": 0, "high": 1}
    cached = {r["band"]: r["vehicles"] for r in speed.cached_band_counts(spark, profile).collect()}
    assert cached == bands
    assert not profile.is_cached


def test_stress_categories_always_three(spark):
    telemetry, _ = frames(spark)
    rows = {r["speed_category"]: r for r in speed.stress_by_speed_category(telemetry.where("msg_id = 6")).collect()}
    assert rows["low"]["readings"] == 1 and rows["low"]["avg_engine_stress"] is None
    assert rows["high"]["readings"] == 0 and rows["medium"]["readings"] == 0


def test_quantile_bands_within_rank_error(spark, medium_dir):
    from fleetlens.sources.tables import read_telemetry, read_vehicles

    profile = speed.vehicle_city_profile(read_telemetry(spark, medium_dir), read_vehicles(spark, medium_dir))
    values = sorted(r["avg_speed"] for r in profile.collect())
    n = len(values)
    approx = speed.speed_quantiles(profile).first()
    exact = speed.speed_quantiles(profile, exact=True).first()
    import math

    for p, name in ((0.33, "q33"), (0.66, "q66")):
        rank = next(i + 1 for i, v in enumerate(values) if i + 1 >= p * n)
        assert exact[name] == values[rank - 1]
        allowed = {values[i] for i in range(max(0, rank - 1 - math.ceil(0.01 * n)), min(n, rank + math.ceil(0.01 * n)))}
        assert approx[name] in allowed
    bands = {r["band"]: r["vehicles"] for r in speed.quantile_speed_bands(profile).collect()}
    assert sum(bands.values()) == n and set(bands) == {"low", "medium", "high"}
