"""Jobs over the master panel: the build, the split, training rows and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import WEATHER_LABELS
from flowwatch.operators import features, profiles
from flowwatch.plans import tables
from flowwatch.plans.common_sql import MASTER_WITH


def build_master(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The hourly master panel of the best 18 sensors, stored and reused unless forced."""
    return tables.master_table(spark, data_dir, force=force)


MASTER_SQL = MASTER_WITH + "SELECT * FROM master"


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master hour marked as training (before the test start) or test."""
    return features.with_temporal_split(tables.master_table(spark, data_dir)).select(
        "sensor_id", "ts", "is_train")


SPLIT_SQL = MASTER_WITH + "SELECT sensor_id, ts, ts < TIMESTAMP '2025-10-01 00:00:00' AS is_train FROM master"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows fit for model training; fails below 100 rows."""
    return features.training_rows(tables.master_table(spark, data_dir)).select("sensor_id", "ts", "flow")


TRAINING_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ("flow", *settings.MODEL_FEATURES))
TRAINING_ROWS_SQL = MASTER_WITH + f"""
SELECT sensor_id, ts, flow FROM master
WHERE ts < TIMESTAMP '2025-10-01 00:00:00' AND is_reliable AND {TRAINING_COMPLETE}"""


def regularize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's reliable flows on an hourly grid, the last value carried forward."""
    return features.regularize_series(tables.master_table(spark, data_dir))


REGULARIZE_SQL = MASTER_WITH + """,
good AS (SELECT sensor_id, ts, flow FROM master WHERE is_reliable AND flow IS NOT NULL),
grid AS (
    SELECT sensor_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM good GROUP BY sensor_id)
SELECT g.sensor_id, g.ts,
       last_value(o.flow IGNORE NULLS) OVER (PARTITION BY g.sensor_id ORDER BY g.ts
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM grid g LEFT JOIN good o ON o.sensor_id = g.sensor_id AND o.ts = g.ts"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct sensors, first and last hour of the master."""
    return profiles.dataset_overview(tables.master_table(spark, data_dir))


OVERVIEW_SQL = MASTER_WITH + """
SELECT count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors, min(ts) AS first_ts, max(ts) AS last_ts
FROM master"""


def describe_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact descriptive statistics of hourly flow over the master."""
    return profiles.describe_column(tables.master_table(spark, data_dir), "flow")


DESCRIBE_FLOW_SQL = MASTER_WITH + """
SELECT count(flow) AS count, avg(flow) AS mean, stddev_samp(flow) AS std, min(flow) AS min,
       quantile_cont(flow, 0.25) AS p25, quantile_cont(flow, 0.5) AS p50,
       quantile_cont(flow, 0.75) AS p75, max(flow) AS max
FROM master"""


def missing_and_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of missing and of zero flows over the master."""
    return profiles.missing_and_zero(tables.master_table(spark, data_dir), "flow")


MISSING_ZERO_SQL = MASTER_WITH + """
SELECT count(*) AS n_rows, count_if(flow IS NULL) AS n_missing, count_if(flow = 0) AS n_zero,
       coalesce(count_if(flow IS NULL) / nullif(count(*), 0), 0) AS share_missing,
       coalesce(count_if(flow = 0) / nullif(count(*), 0), 0) AS share_zero
FROM master"""


def flow_histogram(spark: SparkSession, data_dir: str, bins: int = 80, log: bool = False) -> DataFrame:
    """Equal-width histogram of hourly flow with empty bins included."""
    return profiles.histogram(spark, tables.master_table(spark, data_dir), "flow", bins, log)


FLOW_HISTOGRAM_SQL = MASTER_WITH + """,
vals AS (SELECT CAST(flow AS DOUBLE) AS x FROM master WHERE flow IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0.0 END AS half FROM vals),
b AS (SELECT lo - half AS lo, hi + half AS hi, (hi - lo + 2 * half) / 80.0 AS w FROM r),
counted AS (
    SELECT least(CAST(floor((x - b.lo) / b.w) AS INTEGER) + 1, 80) AS bin, count(*) AS n
    FROM vals, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lo, b.lo + g.bin * b.w AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT unnest(range(1, 81)) AS bin) g CROSS JOIN b LEFT JOIN counted c ON c.bin = g.bin
WHERE b.lo IS NOT NULL ORDER BY g.bin"""


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow per weekday and hour: the typical week."""
    return profiles.weekly_profile(tables.master_table(spark, data_dir))


WEEKLY_PROFILE_SQL = MASTER_WITH + """
SELECT dow, day_name, hour, avg(flow) AS mean_flow FROM master GROUP BY dow, day_name, hour"""


def weekly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly profile as one row per hour and one column per weekday."""
    return profiles.weekly_matrix(tables.master_table(spark, data_dir))


WEEKLY_MATRIX_SQL = MASTER_WITH + "SELECT hour, " + ", ".join(
    f"avg(flow) FILTER (WHERE dow = {i}) AS {d}" for i, d in enumerate(
        ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
) + " FROM master GROUP BY hour"


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow by month and hour, years pooled."""
    return profiles.monthly_matrix(tables.master_table(spark, data_dir))


MONTHLY_MATRIX_SQL = MASTER_WITH + "SELECT month, " + ", ".join(
    f"avg(flow) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24)) + " FROM master GROUP BY month"


def hourly_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of flow by hour, weekend apart, with the ratio of extreme stds."""
    return profiles.hourly_dispersion(tables.master_table(spark, data_dir))


HOURLY_DISPERSION_SQL = MASTER_WITH + """,
s AS (SELECT is_weekend, hour, avg(flow) AS mean_flow, stddev_samp(flow) AS std_flow
      FROM master GROUP BY is_weekend, hour)
SELECT s.*, (SELECT CASE WHEN min(std_flow) <> 0 THEN max(std_flow) / min(std_flow) END FROM s) AS std_ratio
FROM s"""


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of mean flow in wet hours against dry ones, per hour."""
    return profiles.rain_effect(tables.master_table(spark, data_dir))


RAIN_EFFECT_SQL = MASTER_WITH + """,
h AS (
    SELECT hour,
           avg(flow) FILTER (WHERE coalesce(precipitation, 0) > 0.1) AS wet_mean,
           avg(flow) FILTER (WHERE NOT (coalesce(precipitation, 0) > 0.1)) AS dry_mean
    FROM master WHERE is_reliable GROUP BY hour),
c AS (SELECT *, CASE WHEN dry_mean <> 0 THEN (wet_mean - dry_mean) / dry_mean * 100 END AS change_pct FROM h)
SELECT c.*, (SELECT avg(change_pct) FROM c) AS mean_change_pct FROM c"""


def rain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of flow in wet against dry hours."""
    return profiles.rain_distribution(tables.master_table(spark, data_dir))


RAIN_DISTRIBUTION_SQL = MASTER_WITH + """,
r AS (SELECT coalesce(precipitation, 0) > 0.1 AS wet, CAST(flow AS DOUBLE) AS flow FROM master
      WHERE flow IS NOT NULL),
q AS (SELECT wet, quantile_cont(flow, 0.25) AS q1, quantile_cont(flow, 0.5) AS median,
             quantile_cont(flow, 0.75) AS q3 FROM r GROUP BY wet)
SELECT r.wet, count(*) AS n, q.q1, q.median, q.q3,
       min(flow) FILTER (WHERE flow >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(flow) FILTER (WHERE flow <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count_if(flow < q.q1 - 1.5 * (q.q3 - q.q1) OR flow > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM r JOIN q USING (wet) GROUP BY r.wet, q.q1, q.median, q.q3"""


def network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide hourly series: mean flow over sensors with the hour's weather."""
    return profiles.network_hourly(tables.master_table(spark, data_dir))


NETWORK_HOURLY_SQL = MASTER_WITH + """
SELECT ts, avg(flow) AS mean_flow, count(flow) AS n_sensors, max(temperature_2m) AS temperature_2m,
       max(precipitation) AS precipitation
FROM master GROUP BY ts"""


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reliable hours per sensor, worst first."""
    return profiles.sensor_reliability(tables.master_table(spark, data_dir))


SENSOR_RELIABILITY_SQL = MASTER_WITH + """
SELECT sensor_id, count(*) AS n_rows, count_if(is_reliable) AS n_reliable,
       count_if(is_reliable) / count(*) AS share_reliable
FROM master GROUP BY sensor_id ORDER BY share_reliable, sensor_id"""


def accuracy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of master hours with high, low and missing accuracy."""
    return profiles.accuracy_bands(tables.master_table(spark, data_dir))


ACCURACY_BANDS_SQL = MASTER_WITH + """
SELECT count(*) AS n_rows,
       coalesce(count_if(accuracy >= 80) / nullif(count(*), 0), 0) AS share_high,
       coalesce(count_if(accuracy < 50) / nullif(count(*), 0), 0) AS share_low,
       coalesce(count_if(accuracy IS NULL) / nullif(count(*), 0), 0) AS share_missing
FROM master"""


def day_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow by day type and hour over reliable hours."""
    return profiles.day_type_profile(tables.master_table(spark, data_dir))


DAY_TYPE_PROFILE_SQL = MASTER_WITH + """
SELECT day_type, hour, avg(flow) AS mean_flow, count(flow) AS n FROM master WHERE is_reliable
GROUP BY day_type, hour"""


WEATHER_LABEL_CASE = "CASE weather_code " + " ".join(
    f"WHEN {code} THEN '{label}'" for code, label in WEATHER_LABELS.items()) + " ELSE 'unknown' END"


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow and observed hours per weather label, lowest mean first."""
    return profiles.weather_profile(tables.master_table(spark, data_dir))


WEATHER_PROFILE_SQL = MASTER_WITH + f"""
SELECT {WEATHER_LABEL_CASE} AS weather_label, avg(flow) AS mean_flow, count(flow) AS n_hours
FROM master GROUP BY 1 ORDER BY mean_flow NULLS LAST, weather_label"""


def value_counts_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each day type over master hours, most frequent first."""
    return profiles.value_counts(tables.master_table(spark, data_dir), "day_type")


VALUE_COUNTS_DAY_TYPE_SQL = MASTER_WITH + """
SELECT day_type, count(*) AS count FROM master WHERE day_type IS NOT NULL GROUP BY day_type
ORDER BY count DESC, day_type"""


def observed_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """National holidays that fall inside the master's data."""
    return profiles.observed_holidays(tables.master_table(spark, data_dir))


OBSERVED_HOLIDAYS_SQL = MASTER_WITH + """
SELECT DISTINCT day, holiday_name FROM master WHERE is_national_holiday ORDER BY day"""


def top_sensors_by_volume(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n master sensors with the highest mean hourly flow."""
    return profiles.top_by_mean(tables.master_table(spark, data_dir), n)


TOP_VOLUME_SQL = MASTER_WITH + """
SELECT sensor_id, avg(flow) AS mean_flow FROM master WHERE flow IS NOT NULL GROUP BY sensor_id
ORDER BY mean_flow DESC, sensor_id LIMIT 3"""
