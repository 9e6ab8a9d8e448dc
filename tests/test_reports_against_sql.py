"""Every report with a SQL statement of its result is compared row for row with DuckDB."""

import pytest

from fleetlens.plans import copies, engines, enrichment, health, history, quality, speed, synthetic, table_ops, usage
from fleetlens.sources import feed
from tests.conftest import assert_same, duck_for

CASES = [
    (speed.fast_speed_by_model_job, speed.FAST_SPEED_BY_MODEL_SQL),
    (health.vehicle_health_job, health.VEHICLE_HEALTH_SQL),
    (health.weighted_risk_job, health.WEIGHTED_RISK_SQL),
    (health.normalized_risk_job, health.NORMALIZED_RISK_SQL),
    (health.risky_vehicles_job, health.RISKY_VEHICLES_SQL),
    (health.plant_model_summary_job, health.PLANT_MODEL_SUMMARY_SQL),
    (health.plant_model_score_job, health.PLANT_MODEL_SCORE_SQL),
    (health.intervention_ranking_job, health.INTERVENTION_RANKING_SQL),
    (health.daily_vehicle_health_job, health.DAILY_VEHICLE_HEALTH_SQL),
    (speed.reading_features_job, speed.READING_FEATURES_SQL),
    (history.unified_readings_job, history.UNIFIED_READINGS_SQL),
    (history.gateway_device_check_job, history.GATEWAY_DEVICE_CHECK_SQL),
    (usage.vehicle_trips_job, usage.VEHICLE_TRIPS_SQL),
    (usage.distance_by_day_job, usage.DISTANCE_BY_DAY_SQL),
    (usage.sensor_error_profile_job, usage.SENSOR_ERROR_PROFILE_SQL),
    (engines.hot_running_vehicles_job, engines.HOT_RUNNING_VEHICLES_SQL),
    (engines.fault_codes_by_model_job, engines.FAULT_CODES_BY_MODEL_SQL),
    (quality.validate_telemetry_job, quality.VALIDATE_TELEMETRY_SQL),
    (quality.dedupe_telemetry_job, quality.DEDUPE_TELEMETRY_SQL),
    (quality.clean_vehicle_registry_job, quality.CLEAN_VEHICLE_REGISTRY_SQL),
    (quality.orphan_readings_job, quality.ORPHAN_READINGS_SQL),
    (quality.silent_vehicles_job, quality.SILENT_VEHICLES_SQL),
    (quality.late_arrival_profile_job, quality.LATE_ARRIVAL_PROFILE_SQL),
    (quality.hot_vehicle_keys_job, quality.HOT_VEHICLE_KEYS_SQL),
    (quality.reporting_vehicle_ids_job, quality.REPORTING_VEHICLE_IDS_SQL),
    (quality.reporting_vehicle_count_job, quality.REPORTING_VEHICLE_COUNT_SQL),
    (copies.telemetry_parquet_copy_job, "SELECT * FROM telemetry"),
    (copies.telemetry_csv_copy_job, "SELECT * FROM telemetry"),
    (copies.coalesced_write_job, "SELECT * FROM telemetry"),
    (copies.ingest_feed_csv_job, feed.INGEST_FEED_CSV_SQL),
    (copies.feed_quarantine_job, feed.FEED_QUARANTINE_SQL),
    (enrichment.enrich_join_job, enrichment.ENRICH_JOIN_SQL),
    (enrichment.broadcast_enrich_join_job, enrichment.ENRICH_JOIN_SQL),
    (enrichment.sort_merge_enrich_join_job, enrichment.ENRICH_JOIN_SQL),
    (enrichment.prepartitioned_enrich_join_job, enrichment.ENRICH_JOIN_SQL),
    (enrichment.salted_enrich_join_job, enrichment.ENRICH_JOIN_SQL),
    (enrichment.skewed_vehicle_counts_job, enrichment.SKEWED_VEHICLE_COUNTS_SQL),
    (enrichment.salted_vehicle_counts_job, enrichment.SKEWED_VEHICLE_COUNTS_SQL),
    (enrichment.repartition_by_vehicle_job, "SELECT * FROM telemetry"),
    (speed.vehicle_averages_job, speed.VEHICLE_AVERAGES_SQL),
    (speed.vehicle_city_profile_job, speed.VEHICLE_CITY_PROFILE_SQL),
    (speed.fixed_speed_bands_job, speed.FIXED_SPEED_BANDS_SQL),
    (speed.avg_speed_quantiles_job, speed.AVG_SPEED_QUANTILES_SQL),
    (speed.quantile_speed_bands_job, speed.QUANTILE_SPEED_BANDS_SQL),
    (speed.cached_band_counts_job, speed.FIXED_SPEED_BANDS_SQL),
    (speed.city_type_temperature_job, speed.CITY_TYPE_TEMPERATURE_SQL),
    (speed.fast_vehicle_temperature_job, speed.FAST_VEHICLE_TEMPERATURE_SQL),
    (speed.fuel_efficiency_by_vehicle_job, speed.FUEL_EFFICIENCY_SQL),
    (speed.stress_by_speed_category_job, speed.STRESS_BY_SPEED_CATEGORY_SQL),
    (synthetic.replicate_tagged_job, synthetic.REPLICATE_TAGGED_SQL),
    (synthetic.replicate_doubling_job, synthetic.REPLICATE_DOUBLING_SQL),
    (synthetic.expand_vehicle_registry_job, synthetic.EXPAND_VEHICLE_REGISTRY_SQL),
    (synthetic.assign_city_region_job, synthetic.ASSIGN_CITY_REGION_SQL),
    (synthetic.jitter_purchase_year_job, synthetic.JITTER_PURCHASE_YEAR_SQL),
    (synthetic.vehicle_time_grid_job, synthetic.VEHICLE_TIME_GRID_SQL),
    (synthetic.draw_uniform_measures_job, synthetic.DRAW_UNIFORM_MEASURES_SQL),
    (synthetic.correlated_engine_temp_job, synthetic.CORRELATED_ENGINE_TEMP_SQL),
    (synthetic.inject_speed_spikes_job, synthetic.INJECT_SPEED_SPIKES_SQL),
    (synthetic.class_speed_redraw_job, synthetic.CLASS_SPEED_REDRAW_SQL),
    (synthetic.inject_hot_vehicle_job, synthetic.INJECT_HOT_VEHICLE_SQL),
    (synthetic.sample_readings_job, synthetic.SAMPLE_READINGS_SQL),
    (synthetic.synthesize_readings_job, synthetic.SYNTHESIZE_READINGS_SQL),
    (synthetic.synthesize_grid_readings_job, synthetic.SYNTHESIZE_GRID_READINGS_SQL),
    (table_ops.csv_scan_job, "SELECT * FROM telemetry"),
    (table_ops.csv_directory_scan_job, "SELECT * FROM telemetry"),
    (table_ops.parquet_scan_job, "SELECT * FROM telemetry"),
    (table_ops.inline_table_job, table_ops.INLINE_TABLE_SQL),
    (table_ops.select_columns_job, table_ops.SELECT_COLUMNS_SQL),
    (table_ops.derive_columns_job, table_ops.DERIVE_COLUMNS_SQL),
    (table_ops.drop_columns_job, table_ops.DROP_COLUMNS_SQL),
    (table_ops.alias_columns_job, table_ops.ALIAS_COLUMNS_SQL),
    (table_ops.filter_threshold_job, table_ops.FILTER_THRESHOLD_SQL),
    (table_ops.filter_range_job, table_ops.FILTER_RANGE_SQL),
    (table_ops.filter_sql_job, table_ops.FILTER_SQL_SQL),
    (table_ops.threshold_flags_job, table_ops.THRESHOLD_FLAGS_SQL),
    (table_ops.speed_category_job, table_ops.SPEED_CATEGORY_SQL),
    (table_ops.engine_stress_job, table_ops.ENGINE_STRESS_SQL),
    (table_ops.multi_key_join_job, table_ops.MULTI_KEY_JOIN_SQL),
    (table_ops.row_count_job, table_ops.ROW_COUNT_SQL),
    (table_ops.group_mean_job, table_ops.GROUP_MEAN_SQL),
    (table_ops.group_by_spec_job, table_ops.GROUP_BY_SPEC_SQL),
    (table_ops.group_multi_measure_job, table_ops.GROUP_MULTI_MEASURE_SQL),
    (table_ops.group_flag_counts_job, table_ops.GROUP_FLAG_COUNTS_SQL),
    (table_ops.group_extremes_job, table_ops.GROUP_EXTREMES_SQL),
    (table_ops.group_count_job, table_ops.GROUP_COUNT_SQL),
    (table_ops.global_max_job, table_ops.GLOBAL_MAX_SQL),
    (table_ops.sort_descending_job, table_ops.SORT_DESCENDING_SQL),
    (table_ops.limit_rows_job, table_ops.LIMIT_ROWS_SQL),
    (table_ops.union_all_job, table_ops.UNION_ALL_SQL),
    (table_ops.union_by_name_job, table_ops.UNION_BY_NAME_SQL),
    (table_ops.literal_column_job, table_ops.LITERAL_COLUMN_SQL),
    (table_ops.case_when_job, table_ops.CASE_WHEN_SQL),
    (table_ops.arithmetic_job, table_ops.ARITHMETIC_SQL),
    (table_ops.numeric_cast_job, table_ops.NUMERIC_CAST_SQL),
    (table_ops.floor_bucket_job, table_ops.FLOOR_BUCKET_SQL),
    (table_ops.string_concat_job, table_ops.STRING_CONCAT_SQL),
    (table_ops.parse_timestamp_job, table_ops.PARSE_TIMESTAMP_SQL),
    (table_ops.uniform_draw_job, table_ops.UNIFORM_DRAW_SQL),
    (table_ops.timestamp_sequence_job, table_ops.TIMESTAMP_SEQUENCE_SQL),
    (table_ops.array_explode_job, table_ops.ARRAY_EXPLODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    if which == "odd" and job in (synthetic.synthesize_grid_readings_job, synthetic.synthesize_readings_job):
        pytest.skip("generated tables depend only on the registry, covered on the small tables")
    got = [tuple(r) for r in job(spark, folder).collect()]
    expected = duck_for(folder).execute(sql).fetchall()
    assert_same(got, expected)
