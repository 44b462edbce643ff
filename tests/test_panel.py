"""Master panel jobs against their reference SQL."""

import pytest

from flowwatch.plans import ingest, panel
from tests.compare import assert_same_result

CASES = [
    (panel.build_master, panel.MASTER_SQL, ["sensor_id", "ts"]),
    (panel.temporal_split, panel.SPLIT_SQL, ["sensor_id", "ts"]),
    (panel.training_rows, panel.TRAINING_ROWS_SQL, ["sensor_id", "ts"]),
    (panel.regularize_series, panel.REGULARIZE_SQL, ["sensor_id", "ts"]),
    (panel.dataset_overview, panel.OVERVIEW_SQL, []),
    (panel.describe_flow, panel.DESCRIBE_FLOW_SQL, []),
    (panel.missing_and_zero, panel.MISSING_ZERO_SQL, []),
    (panel.flow_histogram, panel.FLOW_HISTOGRAM_SQL, ["bin"]),
    (panel.weekly_profile, panel.WEEKLY_PROFILE_SQL, ["dow", "hour"]),
    (panel.weekly_matrix, panel.WEEKLY_MATRIX_SQL, ["hour"]),
    (panel.monthly_matrix, panel.MONTHLY_MATRIX_SQL, ["month"]),
    (panel.hourly_dispersion, panel.HOURLY_DISPERSION_SQL, ["is_weekend", "hour"]),
    (panel.rain_effect, panel.RAIN_EFFECT_SQL, ["hour"]),
    (panel.rain_distribution, panel.RAIN_DISTRIBUTION_SQL, ["wet"]),
    (panel.network_hourly, panel.NETWORK_HOURLY_SQL, ["ts"]),
    (panel.sensor_reliability, panel.SENSOR_RELIABILITY_SQL, ["sensor_id"]),
    (panel.accuracy_bands, panel.ACCURACY_BANDS_SQL, []),
    (panel.day_type_profile, panel.DAY_TYPE_PROFILE_SQL, ["day_type", "hour"]),
    (panel.weather_profile, panel.WEATHER_PROFILE_SQL, ["weather_label"]),
    (panel.value_counts_day_type, panel.VALUE_COUNTS_DAY_TYPE_SQL, ["day_type"]),
    (panel.observed_holidays, panel.OBSERVED_HOLIDAYS_SQL, ["day"]),
    (panel.top_sensors_by_volume, panel.TOP_VOLUME_SQL, ["sensor_id"]),
    (ingest.weather_label, ingest.WEATHER_LABEL_SQL, ["ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql, key):
    assert_same_result(job(spark, sf_dir), duck.sql(sql), key)


def test_master_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_result(panel.build_master(spark, odd_dir), duck_odd.sql(panel.MASTER_SQL), ["sensor_id", "ts"])
