"""Jobs over the landed exports: clean tables, quarantine, scans and sensor choice.

Each job takes a session and the folder of landed tables and returns a
DataFrame. The SQL constants restate the same results for DuckDB over views
named after the landed tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import WEATHER_LABELS
from flowwatch.operators import features, profiles
from flowwatch.plans import tables
from flowwatch.plans.common_sql import (
    ACCURACY_CELLS_CTE,
    COUNT_CELLS_CTE,
    TOP_SENSORS_CTE,
    WEATHER_CTE,
    parse_accuracy_sql,
    parse_number_sql,
    with_ctes,
)
from flowwatch.plans.master import most_reliable
from flowwatch.session import work_dir
from flowwatch.sources import exports, store
from flowwatch.sources.events import clean_event_catalog as clean_events


def ingest_flow_export(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """One clean row per sensor and hour of the count export, latest version of each day."""
    return tables.flow_table(spark, data_dir, force=force)


FLOW_EXPORT_SQL = with_ctes(COUNT_CELLS_CTE) + "SELECT * FROM flows"


def ingest_accuracy_export(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """One row per sensor and hour of the accuracy export, accuracy as a percentage."""
    return tables.accuracy_table(spark, data_dir, force=force)


ACCURACY_EXPORT_SQL = with_ctes(ACCURACY_CELLS_CTE) + "SELECT * FROM accuracy"


def ingest_weather_payloads(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """One row per local hour of the weather payloads, latest fetch winning."""
    return tables.weather_table(spark, data_dir, force=force)


WEATHER_PAYLOADS_SQL = with_ctes(WEATHER_CTE) + "SELECT * FROM weather"


def scan_date_range(spark: SparkSession, data_dir: str, first_day: str = "2025-03-01",
                    last_day: str = "2025-03-31") -> DataFrame:
    """Long hourly count rows of an inclusive day range, filtered at the scan."""
    return exports.scan_date_range(tables.raw(spark, data_dir, "loop_counts"), first_day, last_day)


DATE_RANGE_SQL = with_ctes(COUNT_CELLS_CTE) + """
SELECT sensor_id, ts, day, flow FROM flows
WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""


def quarantine_bad_cells(spark: SparkSession, data_dir: str, store_table: bool = True) -> DataFrame:
    """Count and accuracy cells that are present but unreadable, stored beside the clean tables."""
    counts = tables.raw(spark, data_dir, "loop_counts")
    accuracy = tables.raw(spark, data_dir, "loop_accuracy")
    bad = exports.quarantine_bad_cells(counts, accuracy)
    if not store_table:
        return bad
    path = work_dir(spark, "quarantine", store.input_signature(counts, accuracy))
    return store.materialize(spark, path, lambda: bad)


QUARANTINE_SQL = with_ctes(COUNT_CELLS_CTE, ACCURACY_CELLS_CTE) + f"""
SELECT 'counts' AS source, sensor_id, ts, raw FROM count_cells
WHERE raw IS NOT NULL AND ({parse_number_sql("raw")}) IS NULL
UNION ALL
SELECT 'accuracy' AS source, sensor_id, ts, raw FROM accuracy_cells
WHERE raw IS NOT NULL AND ({parse_accuracy_sql("raw")}) IS NULL"""


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor-hour of the accuracy table flagged reliable (>= 80) and usable (>= 50)."""
    return features.with_quality_flags(tables.accuracy_table(spark, data_dir))


QUALITY_FLAGS_SQL = with_ctes(ACCURACY_CELLS_CTE) + """
SELECT sensor_id, ts, accuracy, coalesce(accuracy >= 80, false) AS is_reliable,
       coalesce(accuracy >= 50, false) AS is_usable
FROM accuracy"""


def union_yearly_exports(spark: SparkSession, years: dict[str, DataFrame]) -> DataFrame:
    """One wide table of all yearly exports; each year is stored, and read from there the next time.

    years: the landed export of each year by its name. Their columns may differ.
    """
    return exports.union_exports(
        store.materialize(spark, work_dir(spark, "yearly_exports", store.input_signature(export, params=year)),
                          lambda export=export: export)
        for year, export in years.items())


def top_sensors_by_quality(spark: SparkSession, data_dir: str, n: int = settings.N_SENSORS) -> DataFrame:
    """The n sensors with most reliable accuracy hours among those that report counts."""
    return most_reliable(tables.reliable_table(spark, data_dir), n)


TOP_SENSORS_SQL = with_ctes(ACCURACY_CELLS_CTE, TOP_SENSORS_CTE) + """
SELECT CAST(rank AS INTEGER) AS rank, sensor_id, n_reliable FROM top_sensors"""


def top_sensors_by_coverage(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n (station, sensor) pairs with most hourly rows in the count export."""
    return profiles.top_by_count(tables.flow_table(spark, data_dir), n)


TOP_COVERAGE_SQL = with_ctes(COUNT_CELLS_CTE) + """
SELECT station_id, sensor_id, count(*) AS n_rows FROM flows
GROUP BY station_id, sensor_id ORDER BY n_rows DESC, station_id, sensor_id LIMIT 5"""


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor of the count export: first known metadata, hours, mean flow."""
    return profiles.sensor_catalog(tables.flow_table(spark, data_dir))


def _first_known_sql(column: str) -> str:
    return f"arg_min({column}, ts) FILTER (WHERE {column} IS NOT NULL) AS {column}"


SENSOR_CATALOG_SQL = with_ctes(COUNT_CELLS_CTE) + f"""
SELECT sensor_id, {_first_known_sql("station_id")}, {_first_known_sql("street")},
       {_first_known_sql("direction")}, {_first_known_sql("lon")}, {_first_known_sql("lat")},
       count(flow) AS n_hours, avg(flow) AS mean_flow
FROM flows GROUP BY sensor_id ORDER BY mean_flow DESC NULLS LAST, sensor_id"""


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accuracy and known hours per sensor and day over the accuracy export."""
    return profiles.daily_accuracy(tables.accuracy_table(spark, data_dir))


DAILY_ACCURACY_SQL = with_ctes(ACCURACY_CELLS_CTE) + """
SELECT sensor_id, CAST(ts AS DATE) AS day, avg(accuracy) AS mean_accuracy, count(accuracy) AS n_hours
FROM accuracy GROUP BY sensor_id, CAST(ts AS DATE)"""


def approx_flow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly flow per sensor, stored once."""
    counts = tables.raw(spark, data_dir, "loop_counts")
    with store.sized_tasks(counts):
        return store.materialize(spark, work_dir(spark, "flow_percentiles", store.input_signature(counts)),
                                 lambda: profiles.approx_day_percentiles(tables.flow_days(spark, data_dir)))


def weather_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather hour with the WMO description of its code."""
    return profiles.label_weather(tables.weather_table(spark, data_dir))


WEATHER_LABEL_SQL = with_ctes(WEATHER_CTE) + "SELECT ts, weather_code, CASE weather_code " + " ".join(
    f"WHEN {code} THEN '{label}'" for code, label in WEATHER_LABELS.items()
) + " ELSE 'unknown' END AS weather_label FROM weather"


def clean_event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known road events with trimmed names, normalised impact and sorted sensors."""
    return clean_events(tables.raw(spark, data_dir, "road_events"))


EVENT_CATALOG_CTE = """
event_catalog AS (
    SELECT event_id,
           regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
           start_ts, end_ts,
           lower(regexp_replace(expected_impact, '^\\s+|\\s+$', '', 'g')) AS expected_impact,
           CASE WHEN sensors IS NOT NULL THEN list_sort(list_distinct(sensors)) END AS sensors,
           source,
           coalesce(end_ts >= start_ts, false) AS is_valid
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM road_events) WHERE rn = 1
)"""

EVENT_CATALOG_SQL = with_ctes(EVENT_CATALOG_CTE) + "SELECT * FROM event_catalog"
