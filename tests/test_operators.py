"""Worked cases and invariants of the operators on small tables built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.functions.calendar import with_calendar_parts, with_holidays
from flowwatch.functions.cells import ACCURACY_STEPS, NUMBER_STEPS, parse_accuracy, parse_count, slot_timestamp
from flowwatch.operators import (
    detectors,
    ensemble,
    features,
    injection,
    ranking,
)
from flowwatch.operators.profiles import sensor_catalog
from flowwatch.sources.exports import packed_cells, parsed_cells, parsed_counts, parsed_shares

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def test_count_cells(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "x", "nan", None, " 57.0 ", "-1", "1e999", "", "n.d."]],
                               "c string")
    got = [r[0] for r in df.select(parse_count(F.col("c"))).collect()]
    assert got == [12.0, None, None, None, 57.0, -1.0, None, None, None]


def test_accuracy_cells(spark):
    df = spark.createDataFrame([(v,) for v in ["85%", "0%", "-1%", "", "85 %", "85.5%", None, "abc"]], "c string")
    got = [r[0] for r in df.select(parse_accuracy(F.col("c"))).collect()]
    assert got == [85.0, 0.0, None, None, 85.0, 85.5, None, None]


def test_cells_in_one_text_are_parsed_like_single_ones(spark):
    """The control characters are made up for the test."""
    cells = ["12", "x", "nan", None, " 57.0 ", "-1", "1e999", "", "85%", "85 %", "-1%", "1\x02", "\x01", "3"]
    single = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_count("c"), parse_accuracy("c")).collect()
    row = spark.createDataFrame([tuple(cells)], ", ".join(f"c{i} string" for i in range(len(cells))))
    packed = packed_cells(row.columns)
    got = row.select(parsed_cells(packed, NUMBER_STEPS), parsed_cells(packed, ACCURACY_STEPS)).first()
    assert [list(values) for values in got] == [[r[0] for r in single], [r[1] for r in single]]


def test_catalog_does_not_sort_hours(spark):
    rows = [(1, "N1", dt.datetime(2024, 1, 1, h), float(h), None if h < 2 else "Via Roma", None, 11.0, 44.0) for h in range(4)]
    found = sensor_catalog(spark.createDataFrame(
        rows, "sensor_id long, station_id string, ts timestamp_ntz, flow double, street string, direction string, lon double, lat double"))
    assert [tuple(r) for r in found.collect()] == [(1, "N1", "Via Roma", None, 11.0, 44.0, 4, 1.5)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # The deepest aggregation comes last.
    assert plan.rfind("HashAggregate") > plan.rfind("SortAggregate")


def test_slot_timestamp_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        row = spark.createDataFrame([(dt.date(2024, 3, 31),)], "d date").select(
            slot_timestamp(F.col("d"), F.lit(2)).alias("ts")).collect()[0]
        assert row.ts == dt.datetime(2024, 3, 31, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_quality_flags(spark):
    df = spark.createDataFrame([(v,) for v in [80.0, 79.9, 50.0, 49.9, None]], "accuracy double")
    rows = features.with_quality_flags(df).collect()
    assert [r.is_reliable for r in rows] == [True, False, False, False, False]
    assert [r.is_usable for r in rows] == [True, True, True, False, False]


def test_day_types(spark):
    calendar = spark.createDataFrame([
        (dt.date(2024, 1, 6), "Epiphany", "national"), (dt.date(2024, 4, 1), "Easter Monday", "national"),
        (dt.date(2024, 10, 4), "Local feast", "local")], "day date, name string, scope string")
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 4, 1), dt.date(2024, 10, 4)]
    df = spark.createDataFrame([(d, dt.datetime(d.year, d.month, d.day, 8)) for d in days], "day date, ts timestamp_ntz")
    rows = with_holidays(with_calendar_parts(df), calendar).orderBy("day").collect()
    assert [r.day_type for r in rows] == ["holiday", "weekend", "workday", "holiday", "holiday"]
    assert rows[4].holiday_name is None and rows[4].is_local_holiday
    assert rows[0].day_name == "Saturday" and rows[0].dow == 5


def test_lags_and_rolling(spark):
    values = [10.0, 20.0, None, 40.0, 50.0]
    df = spark.createDataFrame([(1, T0 + i * H, v) for i, v in enumerate(values)], "sensor_id long, ts timestamp_ntz, flow double")
    rows = features.with_rolling_features(features.with_lag_features(df, lags=(1,))).orderBy("ts").collect()
    assert [r.lag_1h for r in rows] == [None, 10.0, 20.0, None, 40.0]
    means = [r.rolling_mean_24h for r in rows]
    assert means[0] is None and means[1:3] == [10.0, 15.0] and means[3] == 15.0
    assert math.isclose(means[4], 23.333333, rel_tol=1e-6)
    stds = [r.rolling_std_24h for r in rows]
    assert stds[:2] == [None, None]
    assert math.isclose(stds[2], 7.0710678, rel_tol=1e-6) and math.isclose(stds[4], 15.2752523, rel_tol=1e-6)


def test_regularize_series(spark):
    df = spark.createDataFrame([(1, T0, 10.0, True), (1, T0 + H, 99.0, False), (1, T0 + 3 * H, 40.0, True)],
                               "sensor_id long, ts timestamp_ntz, flow double, is_reliable boolean")
    rows = features.regularize_series(df).orderBy("ts").collect()
    assert [r.value for r in rows] == [10.0, 10.0, 10.0, 40.0]


def test_rank_normalize_and_partitioning(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 5, 9])], "k long, s double")
    assert [r.r for r in ranking.rank_normalize(df, "s", "r").orderBy("k").collect()] == [0.375, 0.375, 0.75, 1.0]
    rng = np.random.default_rng(3)
    values = np.round(rng.exponential(size=3000), 1)
    big = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k long, s double")
    a = {r.k: r.r for r in ranking.rank_normalize(big.repartition(7), "s", "r", n_buckets=8).collect()}
    b = {r.k: r.r for r in ranking.rank_normalize(big.coalesce(1), "s", "r", n_buckets=64).collect()}
    assert a == b
    order = values.argsort(kind="stable")
    ranks = np.empty(len(values))
    for v in np.unique(values):
        idx = np.flatnonzero(values == v)
        below = (values < v).sum()
        ranks[idx] = (below + (len(idx) + 1) / 2) / len(values)
    assert all(math.isclose(a[i], ranks[i], rel_tol=1e-12) for i in order[:50])


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=2000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = {r.p: r.value for r in ranking.exact_percentiles(df, "x", [0.01, 0.25, 0.5, 0.99], n_buckets=16).collect()}
    for p, v in got.items():
        assert math.isclose(v, float(np.percentile(values, p * 100)), rel_tol=1e-9, abs_tol=1e-12)


def test_percentile_alerts(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "score_ensemble double")
    rows = ensemble.percentile_alerts(df, 99.0).collect()
    assert math.isclose(rows[0].threshold, 96.16) and sum(r.alert for r in rows) == 1
    flat = spark.createDataFrame([(3.0,)] * 4, "score_ensemble double")
    assert not any(r.alert for r in ensemble.percentile_alerts(flat).collect())


def test_robust_zscore(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 100]] + [(2, float(v)) for v in [5, 5, 5, 9]],
                               "sensor_id long, flow double")
    rows = detectors.robust_zscore(df).collect()
    one = sorted((r.flow, r.median, r.mad, r.score) for r in rows if r.sensor_id == 1)
    assert one[-1][1:3] == (3.0, 1.0) and math.isclose(one[-1][3], 65.4256, rel_tol=1e-4)
    assert sorted(r.score for r in rows if r.sensor_id == 2) == [0.0, 0.0, 0.0, 4.0]


def test_injected_values(spark):
    truth = spark.createDataFrame([(1, T0, "spike", 1.5), (1, T0 + H, "shift", 0.5), (1, T0 + 2 * H, "drop", 0.1),
                                   (1, T0 + 3 * H, "zero_plateau", 0.0)],
                                  "sensor_id long, ts timestamp_ntz, kind string, intensity double")
    master = spark.createDataFrame([(1, T0, 1.0), (1, T0 + H, 3.0), (1, T0 + 2 * H, 100.0), (1, T0 + 3 * H, None),
                                    (1, T0 + 4 * H, 7.0)], "sensor_id long, ts timestamp_ntz, flow double")
    rows = injection.inject_anomalies(master, truth).orderBy("ts").collect()
    assert [r.flow_injected for r in rows] == [2.0, 4.0, 10.0, 0.0, 7.0]
    assert [r.injected_raw for r in rows][:3] == [2.5, 4.5, pytest.approx(10.0)]
    assert rows[4].injected_raw is None


def test_sampled_segments_are_disjoint_and_reliable(spark):
    hours = 24 * 40
    rows = []
    for s in range(1, 4):
        for h in range(hours):
            rows.append((s, T0 + h * H, float(h % 24), h % 97 != 5))
    master = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, flow double, is_reliable boolean")
    segs = injection.sample_segments(master, n=40, seed=7, window_start=T0 + 24 * H)
    truth = injection.expand_truth(segs)
    hours_taken = truth.collect()
    keys = [(r.sensor_id, r.ts) for r in hours_taken]
    assert len(keys) == len(set(keys)), "segments overlap"
    reliable = {(r.sensor_id, r.ts) for r in master.where("is_reliable").collect()}
    assert set(keys) <= reliable
    seg_rows = segs.collect()
    assert 0 < len(seg_rows) <= 40 and all(r.start_ts >= T0 + 24 * H for r in seg_rows)
    again = {(r.sensor_id, r.start_ts, r.kind) for r in injection.sample_segments(
        master.repartition(5), n=40, seed=7, window_start=T0 + 24 * H).collect()}
    assert again == {(r.sensor_id, r.start_ts, r.kind) for r in seg_rows}
    quotas = injection.kind_quotas(40)
    assert sum(quotas.values()) == 40 and quotas["spike"] == 12 and quotas["shift"] == 8


def _rank_ok(values, reported, p, tolerance=0.01):
    """True when ``reported`` is one of ``values`` and some rank it holds is near p * n."""
    import bisect

    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, reported), bisect.bisect_right(values, reported)
    if lo == hi:
        return False
    target = p * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_approx_percentiles_stay_within_rank_error(spark, sf_dir):
    from flowwatch.operators import profiles
    from flowwatch.plans import tables

    built = spark.createDataFrame(
        [(1, 5.0)] + [(2, float(v)) for v in [0, 0, 0, 0, 7, 7, 100]] + [(2, None), (3, None)]
        + [(4, float(v % 13)) for v in range(1000)],
        "sensor_id long, flow double")
    flows = tables.flow_table(spark, sf_dir).select("sensor_id", "flow").unionByName(
        built.withColumn("sensor_id", F.col("sensor_id") - 10_000))
    got = profiles.approx_percentiles(flows).collect()
    exact = flows.where(F.col("flow").isNotNull()).groupBy("sensor_id").agg(
        F.collect_list("flow").alias("v")).collect()
    values = {r["sensor_id"]: r["v"] for r in exact}
    assert {r["sensor_id"] for r in got} == set(values)
    for r in got:
        v = values[r["sensor_id"]]
        assert r["n"] == len(v)
        for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(v, r[name], p), (r["sensor_id"], name, r[name])


def test_percentiles_of_days_send_no_sketches(spark):
    """The days of a sensor meet in one task, so nothing but them is shuffled."""
    from flowwatch.operators import profiles

    days = spark.createDataFrame([(1, [float(h) for h in range(24)]), (1, [None] * 24), (2, [None] * 24)], "sensor_id long, flows array<double>")
    got = profiles.approx_day_percentiles(days)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in got.collect()] == [(1, 24, 1.0, 11.0, 22.0)]


def test_histogram_bins_hold_what_their_edges_say(spark):
    from flowwatch.operators.profiles import histogram

    values = [float(x) for x in range(89)]
    rows = histogram(spark, spark.createDataFrame([(x,) for x in values], "flow double")).collect()
    for row in rows:
        inside = [x for x in values if row.lo <= x < row.hi or (row.bin == len(rows) and x == max(values))]
        assert row["count"] == len(inside), row


def test_histogram_of_equal_values_widens_the_range(spark):
    from flowwatch.operators.profiles import histogram

    rows = histogram(spark, spark.createDataFrame([(5.0,), (5.0,), (None,)], "flow double")).collect()
    assert (rows[0].lo, rows[-1].hi) == (4.5, 5.5)
    assert [(row.bin, row["count"]) for row in rows if row["count"]] == [(41, 2)]


def test_days_of_plain_numbers_parse_like_all_others(spark):
    """Cells made up for the test: each day holds one of them beside plain ones, so that both ways of parsing occur."""
    cells = ["12", "-1", "85%", "85 %", "8 5.5%", "85%%", "%", "", " 7 ", "1e3", "1e999", "1-2", ".", "NaN", "1d", "n.d.", "\t9", "\x0112", "\x0212", None]
    days = spark.createDataFrame([("40", c, "90%") for c in cells] + [(c, "3", None) for c in cells], "a string, b string, c string")
    packed = packed_cells(["a", "b", "c"])
    got = days.select(parsed_counts(packed), parsed_cells(packed, NUMBER_STEPS), parsed_shares(packed), parsed_cells(packed, ACCURACY_STEPS)).collect()
    assert len(got) == 2 * len(cells)
    for counts, one_by_one, shares, shares_one_by_one in got:
        assert counts == one_by_one and shares == shares_one_by_one
