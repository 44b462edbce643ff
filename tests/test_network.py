"""Jobs over all sensors against their reference SQL, and worked cases."""

import datetime as dt

import pytest

from flowwatch.plans import network
from flowwatch.sources.exports import union_exports
from tests.compare import assert_same_result

CASES = [
    (network.network_alerts, network.NETWORK_ALERTS_SQL, ["sensor_id", "ts"]),
    (network.level_drift, network.LEVEL_DRIFT_SQL, ["sensor_id", "month"]),
    (network.data_quality_issues, network.QUALITY_ISSUES_SQL, ["sensor_id", "start_ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql, key):
    assert_same_result(job(spark, sf_dir), duck.sql(sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_result(job(spark, odd_dir), duck_odd.sql(sql), key)


def test_unknown_and_sound_hours_end_a_faulty_period(spark):
    start = dt.datetime(2025, 1, 1, 22)
    rows = [(1, start + dt.timedelta(hours=h), a) for h, a in enumerate([100.0, 79.0, 40.0, None, 0.0, 80.0])]
    got = network.faulty_periods(spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, accuracy double"))
    assert [(r.start_ts, r.end_ts, r.n_hours, r.n_unusable, r.mean_accuracy) for r in got.orderBy("start_ts").collect()] == [
        (rows[1][1], rows[2][1], 2, 1, 59.5), (rows[4][1], rows[4][1], 1, 1, 0.0)]


def test_level_is_compared_with_the_same_month_a_year_before(spark):
    rows = [(1, dt.datetime(2024, 5, 3), 90.0, 100.0), (1, dt.datetime(2025, 5, 3), 108.0, 100.0),
            (1, dt.datetime(2025, 6, 3), 50.0, 0.0)]
    hours = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, flow double, expected double")
    got = {r.month: r for r in network.monthly_levels(hours).collect()}
    assert got[dt.date(2024, 5, 1)].yearly_change is None
    assert got[dt.date(2025, 5, 1)].yearly_change == pytest.approx(0.2)
    assert got[dt.date(2025, 6, 1)].level is None


def test_union_keeps_rows_and_columns_of_all_exports(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a")], "id long, lane string")
    new = spark.createDataFrame([("Via Roma ", 2)], "street string, id long")
    expected = [(1, "a", None), (1, "a", None), (2, None, "Via Roma ")]
    for order in ([old, new], [new, old]):
        got = union_exports(order)
        assert got.columns == ["id", "lane", "street"]
        assert sorted(map(tuple, got.collect())) == expected


def test_days_are_compared_whole(spark):
    """Counts of 10, 20 and 60 at every hour of three Mondays, one hour unreliable; a second sensor has no accuracy."""
    days = [dt.date(2025, 3, 3), dt.date(2025, 3, 10), dt.date(2025, 3, 17)]
    flows = [(s, day, [n] * 24) for s in (1, 2) for day, n in zip(days, (10.0, 20.0, 60.0))]
    shares = [(1, day, [79.0 if (day, h) == (days[2], 5) else None if h == 6 else 80.0 for h in range(24)]) for day in days]
    got = network.against_typical_day(
        spark.createDataFrame(flows, "sensor_id long, day date, flows array<double>"),
        spark.createDataFrame(shares, "sensor_id long, day date, shares array<double>"),
        spark.createDataFrame([], "day date, name string, scope string"))
    rows = {r.ts: (r.sensor_id, r.flow, r.expected, r.mad) for r in got.collect()}
    assert len(rows) == 3 * 23 - 1
    assert rows[dt.datetime(2025, 3, 17, 4)] == (1, 60.0, 20.0, 10.0) and rows[dt.datetime(2025, 3, 3, 5)] == (1, 10.0, 15.0, 5.0)


def test_stored_days_are_whole(spark):
    """One row for each day, not one for each hour, and hours without a typical value left out only when they are read."""
    days = [dt.date(2025, 3, 3), dt.date(2025, 11, 8)]
    kept = network.compared_days(
        spark.createDataFrame([(1, day, [5.0] * 24) for day in days], "sensor_id long, day date, flows array<double>"),
        spark.createDataFrame([(1, day, [90.0] * 24) for day in days], "sensor_id long, day date, shares array<double>"),
        spark.createDataFrame([], "day date, name string, scope string"))
    assert {r.day: (r.flows, r.expected) for r in kept.collect()} == {days[0]: ([5.0] * 24, [5.0] * 24), days[1]: ([5.0] * 24, [None] * 24)}
    assert network.known_hours(kept).count() == 24


def test_only_the_latest_version_of_a_landed_day_counts(spark):
    """A correction replaces the day that it corrects, a copy changes nothing, and an old version that comes last is ignored."""
    day, first, second = dt.date(2025, 3, 3), dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 9)
    flows = [(1, day, second, [7.0] * 24), (1, day, second, [7.0] * 24), (1, day, first, [90.0] * 24)]
    shares = [(1, day, first, [10.0] * 24), (1, day, second, [95.0] * 24)]
    kept = network.compared_days(
        spark.createDataFrame(flows, "sensor_id long, day date, loaded_at timestamp_ntz, flows array<double>"),
        spark.createDataFrame(shares, "sensor_id long, day date, loaded_at timestamp_ntz, shares array<double>").repartition(2),
        spark.createDataFrame([], "day date, name string, scope string")).collect()
    assert [(r.flows, r.expected) for r in kept] == [([7.0] * 24, [7.0] * 24)]
