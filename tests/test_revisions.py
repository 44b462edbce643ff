"""Revisions of past weekly reports against reference SQL, and worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from flowwatch.plans import network, revisions
from flowwatch.sources import exports
from tests.compare import assert_same_result

KEY = ["sensor_id", "ts"]


def test_matches_reference(spark, sf_dir, duck):
    found = revisions.report_revisions(spark, sf_dir)
    assert_same_result(found, duck.sql(revisions.REVISIONS_SQL), KEY)
    added = found.where("change = 'added'").join(network.network_alerts(spark, sf_dir), KEY, "left_anti")
    assert added.isEmpty()


def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_result(revisions.report_revisions(spark, odd_dir), duck_odd.sql(revisions.REVISIONS_SQL), KEY)


def test_report_knows_what_landed_by_the_monday_after(spark):
    sunday, monday = dt.date(2025, 6, 8), dt.date(2025, 6, 9)
    rows = [(sunday, dt.datetime(2025, 6, 9, 23, 59)), (sunday, dt.datetime(2025, 6, 10)), (monday, dt.datetime(2025, 6, 16, 5)),
            (monday, None), (None, dt.datetime(2025, 6, 9))]
    landed = spark.createDataFrame(rows, "day date, loaded_at timestamp_ntz").select(revisions.in_time(F.col("day")))
    assert [row[0] for row in landed.collect()] == [True, False, True, False, False]


def test_added_and_withdrawn_alerts(spark):
    calendar = spark.createDataFrame([], "day date, name string, scope string")
    typical = spark.createDataFrame([(1, "workday", h, 100.0, 10.0) for h in range(5)],
                                    "sensor_id long, day_type string, hour int, expected double, mad double")
    states = [(None, None, 300.0, 100.0), (300.0, 100.0, 300.0, 20.0), (300.0, 90.0, 0.0, 90.0), (0.0, 90.0, 100.0, 90.0),
              (100.0, 90.0, None, None)]
    hours = spark.createDataFrame([(1, dt.datetime(2025, 6, 11, h), *state) for h, state in enumerate(states)],
                                  "sensor_id long, ts timestamp_ntz, " + ", ".join(f"{name} double" for name in revisions.MEASURES))
    found = revisions.revisions(hours, typical, calendar).orderBy("ts").collect()
    assert [(row.ts.hour, row.change) for row in found] == [(0, "added"), (1, "withdrawn"), (3, "withdrawn")]
    assert {row.week for row in found} == {dt.date(2025, 6, 9)}


def test_only_days_with_late_rows_are_told_apart_by_hour(spark):
    """Of two days, the second was corrected after its report."""
    hours, shares = [f"h{h:02d}" for h in range(24)], [f"acc_h{h:02d}" for h in range(24)]
    versions = [("2025-06-02", dt.datetime(2025, 6, 3), "5"), ("2025-06-03", dt.datetime(2025, 6, 4), "7"), ("2025-06-03", dt.datetime(2025, 7, 1), "9")]
    counts = spark.createDataFrame([(day, 1, "N1", at, *[n] * 24) for day, at, n in versions],
                                   "data string, chiave long, id_uni string, loaded_at timestamp_ntz, " + ", ".join(f"{h} string" for h in hours))
    accuracy = spark.createDataFrame([(day, 1, at, *["90%"] * 24) for day, at, _ in versions[:2]],
                                     "data_2 string, chiave long, loaded_at timestamp_ntz, " + ", ".join(f"{h} string" for h in shares))
    found = revisions.revised_hours(counts, accuracy, exports.flow_days(counts), exports.accuracy_days(accuracy)).collect()
    assert {(r.ts.date(), r.flow_known, r.flow, r.accuracy_known, r.accuracy) for r in found} == {(dt.date(2025, 6, 3), 7.0, 9.0, 90.0, 90.0)}
    assert len(found) == 24
