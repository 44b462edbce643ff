"""Landed inputs and the stored tables shared by the jobs.

Every job takes a Spark session and the folder holding the landed tables.
The clean flow, accuracy and weather tables and the master are stored once
per input and code version under the session's checkpoint folder and reread
by later jobs, which keeps query plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.plans.master import MASTER_COLUMNS, build_master, reliable_hours
from flowwatch.session import work_dir
from flowwatch.sources import exports
from flowwatch.sources.store import input_signature, materialize, sized_tasks

FLOW_COLUMNS = ("sensor_id", "station_id", "day", "ts", "flow", "street", "direction", "lon", "lat")
ACCURACY_COLUMNS = ("sensor_id", "ts", "accuracy")


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return exports.read_table(spark, data_dir, name)


def flow_days(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The clean counts, one row of 24 for each sensor and day, stored partitioned by year."""
    counts = raw(spark, data_dir, "loop_counts")
    path = work_dir(spark, "flows", input_signature(counts))
    with sized_tasks(counts):
        return materialize(spark, path, lambda: exports.flow_days(counts).withColumn("year", F.year("day")),
                           force=force, partition_by=["year"]).drop("year")


def flow_table(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The clean hourly count table; days are stored whole and their hours told apart when read."""
    return exports.by_hour(flow_days(spark, data_dir, force), "flows", "flow").select(*FLOW_COLUMNS)


def accuracy_days(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The clean accuracy, one row of 24 shares for each sensor and day, stored partitioned by year."""
    accuracy = raw(spark, data_dir, "loop_accuracy")
    path = work_dir(spark, "accuracy", input_signature(accuracy))
    with sized_tasks(accuracy):
        return materialize(spark, path, lambda: exports.accuracy_days(accuracy).withColumn("year", F.year("day")),
                           force=force, partition_by=["year"]).drop("year")


def accuracy_table(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The clean hourly accuracy table, read from the stored days."""
    return exports.by_hour(accuracy_days(spark, data_dir, force), "shares", "accuracy").select(*ACCURACY_COLUMNS)


def reliable_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of reliable hours of every sensor with counts, stored once."""
    both = [raw(spark, data_dir, name) for name in ("loop_counts", "loop_accuracy")]
    with sized_tasks(*both):
        return materialize(spark, work_dir(spark, "reliable_hours", input_signature(*both)), lambda: reliable_hours(*both))


def weather_table(spark: SparkSession, data_dir: str, first_day: str | None = None,
                  last_day: str | None = None, force: bool = False) -> DataFrame:
    """The hourly weather table, stored once and filtered to a date range on reuse."""
    payloads = raw(spark, data_dir, "weather_payloads")
    path = work_dir(spark, "weather", input_signature(payloads))
    stored = materialize(spark, path, lambda: exports.ingest_weather_payloads(payloads), force=force)
    if first_day is not None:
        stored = stored.where(F.col("ts") >= F.to_timestamp_ntz(F.lit(first_day)))
    if last_day is not None:
        stored = stored.where(F.to_date("ts") <= F.to_date(F.lit(last_day)))
    return stored


def master_table(spark: SparkSession, data_dir: str, n_sensors: int | None = settings.N_SENSORS,
                 force: bool = False) -> DataFrame:
    """The master panel, stored ordered by sensor and time and reread unless forced."""
    tables = [raw(spark, data_dir, n) for n in ("loop_counts", "loop_accuracy", "weather_payloads",
                                                 "holiday_calendar")]
    path = work_dir(spark, "master", input_signature(*tables, params=f"n={n_sensors}"))

    def build() -> DataFrame:
        weather = weather_table(spark, data_dir)
        reliable = None if n_sensors is None else reliable_table(spark, data_dir)
        panel = build_master(*tables, n_sensors=n_sensors, weather=weather, reliable=reliable)
        return panel.repartitionByRange("sensor_id", "ts")

    stored = materialize(spark, path, build, force=force, sort_within=["sensor_id", "ts"])
    return stored.select(*MASTER_COLUMNS)
