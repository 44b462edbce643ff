"""Telling which alerts of past weekly reports late data has changed.

A weekly report is made at the end of the Monday after its week, from the
versions of each sensor-day that have landed by then. Rows that land later, or
correct earlier ones, may add alerts to that week or withdraw some. Only
sensor-days with such a row can differ, so nothing else is parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import with_calendar_parts, with_holidays
from flowwatch.operators.features import reliable
from flowwatch.plans import tables
from flowwatch.plans.common_sql import ACCURACY_CELLS_CTE, COUNT_CELLS_CTE, with_ctes
from flowwatch.plans.network import TYPICAL, TYPICAL_DAY_CTE, deviation, network_hours
from flowwatch.sources import exports

MEASURES = ["flow_known", "accuracy_known", "flow", "accuracy"]


def in_time(day: Column) -> Column:
    """Whether a row had landed when the report on the week of ``day`` was made; false if either time is unknown."""
    made = F.date_add(F.next_day(day, "Monday"), 1).cast("timestamp_ntz")
    return F.coalesce(F.col("loaded_at") < made, F.lit(False))


def revised_hours(counts: DataFrame, accuracy: DataFrame, flows: DataFrame, shares: DataFrame) -> DataFrame:
    """What the report knew and what is known now, for every hour of the sensor-days with late rows.

    ``counts`` and ``accuracy`` are the landed exports, ``flows`` and
    ``shares`` their final tables of days. Columns: sensor_id, ts, flow_known,
    accuracy_known, flow and accuracy.
    """
    landed = [(counts, F.to_date("data")), (accuracy, F.to_date("data_2"))]
    late = [raw.where(~in_time(day)).select(F.col("chiave").alias("late_id"), day.alias("late_day")) for raw, day in landed]
    late = late[0].union(late[1]).distinct()

    def touched(rows: DataFrame, sensor: str, day: Column) -> DataFrame:
        return rows.join(late, (F.col(sensor) == F.col("late_id")) & (day == F.col("late_day")), "left_semi")

    known_counts, known_accuracy = (touched(raw.where(in_time(day)), "chiave", day) for raw, day in landed)
    sources = {
        "flow_known": exports.ingest_flow_export(known_counts).select("sensor_id", "ts", F.col("flow").alias("flow_known")),
        "accuracy_known": exports.ingest_accuracy_export(known_accuracy).withColumnRenamed("accuracy", "accuracy_known"),
        "flow": exports.by_hour(touched(flows, "sensor_id", F.col("day")), "flows", "flow").select("sensor_id", "ts", "flow"),
        "accuracy": exports.by_hour(touched(shares, "sensor_id", F.col("day")), "shares", "accuracy").select("sensor_id", "ts", "accuracy"),
    }
    first, *others = sources.values()
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first.groupBy("sensor_id", "ts").agg(*(F.max(name).alias(name) for name in MEASURES))


def revisions(hours: DataFrame, typical: DataFrame, calendar: DataFrame, cut: float = settings.SEASONAL_CUT) -> DataFrame:
    """The hours on which the report and the final state disagree: 'added' or 'withdrawn' alerts.

    ``typical`` holds the expected flow and its spread for each sensor, day type and hour.
    """
    def alerts(flow: str, accuracy: str) -> Column:
        return reliable(F.col(accuracy)) & F.coalesce(deviation(F.col(flow)) > cut, F.lit(False))

    hours = with_holidays(with_calendar_parts(hours.withColumn("day", F.to_date("ts"))), calendar)
    judged = hours.join(typical, TYPICAL).withColumns(
        {"reported": alerts("flow_known", "accuracy_known"), "final": alerts("flow", "accuracy")})
    return judged.where(F.col("reported") != F.col("final")).select(
        "sensor_id", "ts", F.date_sub(F.next_day("day", "Monday"), 7).alias("week"),
        F.when(F.col("final"), "added").otherwise("withdrawn").alias("change"), *MEASURES)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that late or corrected sensor data has added to past weekly reports or withdrawn from them."""
    calendar = tables.raw(spark, data_dir, "holiday_calendar")
    final = with_holidays(with_calendar_parts(network_hours(spark, data_dir).withColumn("day", F.to_date("ts"))), calendar)
    typical = final.groupBy(*TYPICAL).agg(F.max("expected").alias("expected"), F.max("mad").alias("mad"))
    hours = revised_hours(
        tables.raw(spark, data_dir, "loop_counts"), tables.raw(spark, data_dir, "loop_accuracy"),
        tables.flow_days(spark, data_dir), tables.accuracy_days(spark, data_dir))
    return revisions(hours, typical, calendar)


def _in_time_sql(cells: str, table: str, day: str, names: list[str]) -> str:
    """The expressions of ``cells`` under new names, over the rows that had landed when their week was reported."""
    for name in names:
        cells = cells.replace(name, f"known_{name}")
    landed = f"(SELECT * FROM {table} WHERE loaded_at < date_trunc('week', CAST({day} AS DATE)) + INTERVAL 8 DAY)"
    return cells.replace(f"FROM {table}", f"FROM {landed}")


REVISIONS_SQL = with_ctes(
    COUNT_CELLS_CTE, ACCURACY_CELLS_CTE, TYPICAL_DAY_CTE,
    _in_time_sql(COUNT_CELLS_CTE, "loop_counts", "data", ["counts_latest", "count_cells", "flows"]),
    _in_time_sql(ACCURACY_CELLS_CTE, "loop_accuracy", "data_2", ["accuracy_latest", "accuracy_cells", "accuracy AS ("])) + """,
both_states AS (
    SELECT sensor_id, ts, k.flow AS flow_known, ka.accuracy AS accuracy_known, f.flow, a.accuracy
    FROM flows f FULL JOIN accuracy a USING (sensor_id, ts) FULL JOIN known_flows k USING (sensor_id, ts)
    FULL JOIN known_accuracy ka USING (sensor_id, ts)),
judged AS (
    SELECT b.*, CASE WHEN s.mad = 0 THEN 1.0 ELSE 1.4826 * s.mad END AS unit,
           coalesce(b.accuracy_known >= 80 AND abs(b.flow_known - s.expected) / unit > 3.5, false) AS reported,
           coalesce(b.accuracy >= 80 AND abs(b.flow - s.expected) / unit > 3.5, false) AS final
    FROM both_states b LEFT JOIN days d ON d.day = CAST(b.ts AS DATE)
    JOIN spread s ON s.sensor_id = b.sensor_id AND s.hour = hour(b.ts) AND s.day_type =
        CASE WHEN d.holiday THEN 'holiday' WHEN isodow(b.ts) >= 6 THEN 'weekend' ELSE 'workday' END)
SELECT sensor_id, ts, CAST(date_trunc('week', ts) AS DATE) AS week, CASE WHEN final THEN 'added' ELSE 'withdrawn' END AS change,
       flow_known, accuracy_known, flow, accuracy
FROM judged WHERE reported <> final"""
