"""Jobs over every sensor of the city, not only the best ones of the master.

Each sensor is judged against its own typical day: the median flow for each
day type and hour over reliable training hours. A group holds one value for
each such day of the period, however many sensors there are.
"""

from __future__ import annotations

import datetime as _dt
import warnings
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import with_holidays
from flowwatch.functions.cells import slot_timestamp
from flowwatch.operators.detectors import MAD_SCALE
from flowwatch.plans import tables
from flowwatch.plans.common_sql import ACCURACY_CELLS_CTE, COUNT_CELLS_CTE, with_ctes
from flowwatch.session import work_dir
from flowwatch.sources import exports, store

TYPICAL = ["sensor_id", "day_type", "hour"]


#: A packed day: its number, its type, its version and its 24 values.
DAY_WIDTH = 27


def latest_days(days: np.ndarray) -> np.ndarray:
    """The latest version of each packed day; between equal versions, the greater values win and missing ones lose."""
    known = np.where(np.isnan(days), -np.inf, days)
    order = np.lexsort([*known[:, :1:-1].T, known[:, 0]])
    return days[order[np.diff(known[order, 0], append=np.nan) != 0]]


def packed_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers a sensor's days of each batch into one compressed text of bytes, which takes little room on its way.

    Replaced versions and copies stay behind. The first bytes of all numbers
    come before the second ones, so that equal bytes lie beside each other.
    """
    for batch in batches:
        sensors, day, kind = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("sensor_id", "day", "kind"))
        version = batch.column("version").cast(pa.int64()).to_numpy(zero_copy_only=False)
        values = batch.column("hours").flatten().to_numpy(zero_copy_only=False).reshape(-1, DAY_WIDTH - 3)
        order = np.argsort(sensors, kind="stable")
        days = np.column_stack([day, kind, version, values]).astype("float64")[order]
        starts = np.flatnonzero(np.diff(sensors[order], prepend=sensors[order][:1] - 1))
        packed = [zlib.compress(latest_days(part).view("uint8").reshape(-1, 8).T.tobytes(), 1)
                  for part in np.split(days, starts[1:])] if len(days) else []
        yield pa.RecordBatch.from_arrays([pa.array(sensors[order][starts], pa.int64()), pa.array(packed, pa.binary())], ["sensor_id", "days"])


def unpacked_days(packed: pa.ChunkedArray) -> np.ndarray:
    """The days behind results of ``packed_days``, one row each."""
    parts = [np.frombuffer(zlib.decompress(part), "uint8").reshape(8, -1).T.copy().view("float64") for part in packed.to_pylist()]
    return np.concatenate([np.empty((0, DAY_WIDTH)), *[part.reshape(-1, DAY_WIDTH) for part in parts]])


def compared_days(flows: DataFrame, accuracy: DataFrame, calendar: DataFrame,
                  test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """Days of every sensor beside its typical one.

    flows, accuracy: days with their 24 ``flows`` and ``shares``. Where they
    have a ``loaded_at``, only the latest version of a day counts. Columns:
    sensor_id, day and, with 24 values each, flows (NULL where unreliable),
    expected (median of the sensor's typical day) and mad (median absolute
    deviation from it). Whole days are shuffled, once and packed, and each
    sensor's days are then compared in one place; there are as many as the
    period has. Days of a sensor that are read together are packed together.
    """
    known = "sensor_id IS NOT NULL AND day IS NOT NULL"
    dated = with_holidays(flows.where(known).withColumn("is_weekend", F.weekday("day") >= 5), calendar)
    kind = F.array_position(F.array(F.lit("workday"), F.lit("weekend"), F.lit("holiday")), F.col("day_type"))
    sides = [days.select(
        "sensor_id", F.unix_date("day").alias("day"), kind.alias("kind"), (F.col("loaded_at") if "loaded_at" in days.columns else F.lit(0)).alias("version"),
        F.col(hours).alias("hours")).sortWithinPartitions("sensor_id").mapInArrow(packed_days, "sensor_id bigint, days binary").groupBy("sensor_id")
        for days, kind, hours in ((dated, kind, "flows"), (accuracy.where(known), F.lit(0), "shares"))]
    train_end = np.datetime64(test_start, "us")

    def compare(counted: pa.Table, worked: pa.Table) -> pa.Table:
        days, shares = (latest_days(unpacked_days(side["days"])) for side in (counted, worked))
        pairs = pd.DataFrame({"day": days[:, 0]}).reset_index(names="a").merge(pd.DataFrame({"day": shares[:, 0]}).reset_index(names="b"), on="day")
        days, shares = days[pairs["a"]], shares[pairs["b"], 3:]
        day, kind, flow = days[:, 0].astype("int32"), days[:, 1], np.where(shares >= settings.RELIABLE_ACCURACY, days[:, 3:], np.nan)
        ts = day.astype("datetime64[D]").astype("datetime64[us]")[:, None] + np.arange(24) * np.timedelta64(1, "h")
        train = np.where(ts < train_end, flow, np.nan)
        expected, mad = np.full(flow.shape, np.nan), np.full(flow.shape, np.nan)
        for same in (kind == k for k in np.unique(kind)):
            # An hour without training values has no median.
            with warnings.catch_warnings():
                warnings.simplefilter("ignore", RuntimeWarning)
                middle = np.nanmedian(train[same], axis=0)
                expected[same], mad[same] = middle, np.nanmedian(np.abs(train[same] - middle), axis=0)
        # Days with the same typical one lie together and take little room.
        order = np.lexsort((day, kind))
        each = pa.array(np.arange(len(day) + 1, dtype="int32") * 24)
        hours = [pa.ListArray.from_arrays(each, pa.array(values[order].ravel(), from_pandas=True)) for values in (flow, expected, mad)]
        sensor = pa.array(np.repeat(counted["sensor_id"].to_numpy()[:1], len(day)), pa.int64())
        return pa.table([sensor, pa.array(day[order]).cast(pa.date32()), *hours], ["sensor_id", "day", "flows", "expected", "mad"])

    return sides[0].cogroup(sides[1]).applyInArrow(
        compare, "sensor_id bigint, day date, flows array<double>, expected array<double>, mad array<double>")


def known_hours(days: DataFrame) -> DataFrame:
    """The hours of ``compared_days`` that have a flow and an expected flow: sensor_id, ts, flow, expected, mad."""
    zipped = F.arrays_zip(F.sequence(F.lit(0), F.lit(23)).alias("hour"), F.col("flows").alias("flow"), F.col("expected"), F.col("mad"))
    hours = days.select("sensor_id", "day", F.inline(zipped)).where("flow IS NOT NULL AND expected IS NOT NULL")
    return hours.select("sensor_id", slot_timestamp(F.col("day"), F.col("hour")).alias("ts"), "flow", "expected", "mad")


def against_typical_day(flows: DataFrame, accuracy: DataFrame, calendar: DataFrame,
                        test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """Reliable hours that have a flow and an expected flow, from days as in ``compared_days``."""
    return known_hours(compared_days(flows, accuracy, calendar, test_start))


def network_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reliable hour of every sensor beside its typical one; whole days are stored, once."""
    raw = [tables.raw(spark, data_dir, name) for name in ("loop_counts", "loop_accuracy", "holiday_calendar")]
    with store.sized_tasks(*raw):
        return known_hours(store.materialize(
            spark, work_dir(spark, "network_days", store.input_signature(*raw)),
            lambda: compared_days(exports.landed_flows(raw[0]), exports.landed_shares(raw[1]), raw[2])))


def deviation(flow: Column) -> Column:
    """The robust z-score of a flow against ``expected`` and ``mad``."""
    divisor = F.when(F.col("mad") == 0, F.lit(1.0)).otherwise(MAD_SCALE * F.col("mad"))
    return F.abs(flow - F.col("expected")) / divisor


def unusual_hours(hours: DataFrame, cut: float = settings.SEASONAL_CUT) -> DataFrame:
    """Hours whose robust z-score is above ``cut``, with the number of sensors alerting at the same time."""
    alerts = hours.withColumn("score", deviation(F.col("flow"))).where(F.col("score") > cut)
    # One row for each hour of the period, whatever the number of sensors.
    together = alerts.groupBy("ts").agg(F.count("*").alias("n_sensors"))
    return alerts.join(F.broadcast(together), "ts").select("sensor_id", "ts", "flow", "expected", "score", "n_sensors")


def network_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual hours of all sensors, to tell city-wide from local disruption."""
    return unusual_hours(network_hours(spark, data_dir))


TYPICAL_DAY_CTE = """
days AS (SELECT day, true AS holiday FROM holiday_calendar WHERE day IS NOT NULL GROUP BY day),
hours AS (
    SELECT f.sensor_id, f.ts, f.flow, hour(f.ts) AS hour,
           CASE WHEN d.holiday THEN 'holiday' WHEN isodow(f.ts) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type
    FROM flows f JOIN accuracy a USING (sensor_id, ts) LEFT JOIN days d ON d.day = f.day
    WHERE a.accuracy >= 80 AND f.flow IS NOT NULL),
typical AS (
    SELECT sensor_id, day_type, hour, median(flow) AS expected FROM hours
    WHERE ts < TIMESTAMP '2025-10-01' GROUP BY ALL),
spread AS (
    SELECT sensor_id, day_type, hour, expected, median(abs(flow - expected)) AS mad
    FROM hours JOIN typical USING (sensor_id, day_type, hour) WHERE ts < TIMESTAMP '2025-10-01' GROUP BY ALL)"""

NETWORK_ALERTS_SQL = with_ctes(COUNT_CELLS_CTE, ACCURACY_CELLS_CTE, TYPICAL_DAY_CTE) + """
SELECT *, count(*) OVER (PARTITION BY ts) AS n_sensors FROM (
    SELECT sensor_id, ts, flow, expected,
           abs(flow - expected) / CASE WHEN mad = 0 THEN 1.0 ELSE 1.4826 * mad END AS score
    FROM hours JOIN spread USING (sensor_id, day_type, hour))
WHERE score > 3.5"""


def monthly_levels(hours: DataFrame) -> DataFrame:
    """Flow of each sensor and month relative to its typical days, and the change from a year earlier."""
    months = hours.groupBy("sensor_id", F.to_date(F.date_trunc("month", "ts")).alias("month")).agg(
        F.count("*").alias("n_hours"), F.sum("flow").alias("flow_sum"), F.sum("expected").alias("expected_sum"))
    months = months.withColumn("level", F.try_divide("flow_sum", "expected_sum"))
    same_month = Window.partitionBy("sensor_id", F.month("month")).orderBy("month")
    year_before = F.when(F.lag("month").over(same_month) == F.add_months("month", -12), F.lag("level").over(same_month))
    return months.withColumn("yearly_change", F.try_divide(F.col("level"), year_before) - 1)


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traffic level of every sensor, to catch slow shifts that raise no alert."""
    return monthly_levels(network_hours(spark, data_dir))


LEVEL_DRIFT_SQL = with_ctes(COUNT_CELLS_CTE, ACCURACY_CELLS_CTE, TYPICAL_DAY_CTE) + """,
months AS (
    SELECT sensor_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_hours, sum(flow) AS flow_sum,
           sum(expected) AS expected_sum, sum(flow) / nullif(sum(expected), 0) AS level
    FROM hours JOIN typical USING (sensor_id, day_type, hour) GROUP BY ALL)
SELECT m.*, m.level / nullif(y.level, 0) - 1 AS yearly_change
FROM months m LEFT JOIN months y ON y.sensor_id = m.sensor_id AND y.month = m.month - INTERVAL 1 YEAR"""


def faulty_periods(accuracy: DataFrame, faulty_below: float = settings.RELIABLE_ACCURACY,
                   unusable_below: float = settings.USABLE_ACCURACY) -> DataFrame:
    """Longest runs of consecutive hours in which a sensor's accuracy was known and too low."""
    order = Window.partitionBy("sensor_id").orderBy("ts")
    faulty = accuracy.where(F.col("accuracy") < faulty_below)
    # Within a run, time and row number grow alike, so their difference names the run.
    run = F.col("ts") - F.make_dt_interval(hours=F.row_number().over(order))
    return faulty.withColumn("run", run).groupBy("sensor_id", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_hours"),
        F.count_if(F.col("accuracy") < unusable_below).alias("n_unusable"),
        F.avg("accuracy").alias("mean_accuracy")).drop("run")


def data_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which sensors worked badly, stored for maintenance apart from the traffic alerts."""
    raw = tables.raw(spark, data_dir, "loop_accuracy")
    with store.sized_tasks(raw):
        return store.materialize(spark, work_dir(spark, "data_quality_issues", store.input_signature(raw)),
                                 lambda: faulty_periods(tables.accuracy_table(spark, data_dir)))


QUALITY_ISSUES_SQL = with_ctes(ACCURACY_CELLS_CTE) + """,
faulty AS (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY sensor_id ORDER BY ts)) AS run
    FROM accuracy WHERE accuracy < 80)
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
       count(*) FILTER (accuracy < 50) AS n_unusable, avg(accuracy) AS mean_accuracy
FROM faulty GROUP BY sensor_id, run"""
