"""The ingest jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from flowwatch.plans import ingest
from tests.compare import assert_same_result

CASES = [
    (ingest.ingest_flow_export, ingest.FLOW_EXPORT_SQL, ["sensor_id", "ts"]),
    (ingest.ingest_accuracy_export, ingest.ACCURACY_EXPORT_SQL, ["sensor_id", "ts"]),
    (ingest.ingest_weather_payloads, ingest.WEATHER_PAYLOADS_SQL, ["ts"]),
    (ingest.scan_date_range, ingest.DATE_RANGE_SQL, ["sensor_id", "ts"]),
    (ingest.quarantine_bad_cells, ingest.QUARANTINE_SQL, ["source", "sensor_id", "ts"]),
    (ingest.quality_flags, ingest.QUALITY_FLAGS_SQL, ["sensor_id", "ts"]),
    (ingest.top_sensors_by_quality, ingest.TOP_SENSORS_SQL, ["rank"]),
    (ingest.top_sensors_by_coverage, ingest.TOP_COVERAGE_SQL, ["station_id", "sensor_id"]),
    (ingest.sensor_catalog, ingest.SENSOR_CATALOG_SQL, ["sensor_id"]),
    (ingest.daily_accuracy, ingest.DAILY_ACCURACY_SQL, ["sensor_id", "day"]),
    (ingest.clean_event_catalog, ingest.EVENT_CATALOG_SQL, ["event_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql, key):
    assert_same_result(job(spark, sf_dir), duck.sql(sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_result(job(spark, odd_dir), duck_odd.sql(sql), key)
