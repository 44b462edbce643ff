"""Per-sensor features, quality flags and the training selection.

Windows partition by sensor and order by time. After the ingest every
(sensor, hour) is unique, so one window partition holds at most one row per
hour of the period (17,544 for two years) however many sensors there are:
the work grows with the number of sensors, spread over tasks, not with the
size of any one partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import wall_clock


def sensor_window(key: str = "sensor_id", ts: str = "ts"):
    return Window.partitionBy(key).orderBy(ts)


def with_lag_features(df: DataFrame, target: str = "flow", lags=settings.LAGS,
                      key: str = "sensor_id", ts: str = "ts") -> DataFrame:
    """Adds ``lag_{k}h``: the target ``k`` rows earlier in the same sensor.

    Lags count rows, not hours: after a missing day ``lag_24h`` is older
    than 24 hours.
    """
    w = sensor_window(key, ts)
    return df.withColumns({f"lag_{k}h": F.lag(target, k).over(w) for k in lags})


def with_rolling_features(df: DataFrame, target: str = "flow", window: int = settings.ROLLING_WINDOW,
                          key: str = "sensor_id", ts: str = "ts") -> DataFrame:
    """Adds the mean and sample std of the previous ``window`` rows, current row excluded.

    NULL values are skipped; the mean needs one value and the std two.
    """
    w = sensor_window(key, ts).rowsBetween(-window, -1)
    return df.withColumns({
        f"rolling_mean_{window}h": F.avg(target).over(w),
        f"rolling_std_{window}h": F.stddev_samp(target).over(w),
    })


def reliable(accuracy: Column, threshold: float = settings.RELIABLE_ACCURACY) -> Column:
    """accuracy >= threshold; an unknown accuracy is never reliable."""
    return F.coalesce(accuracy >= F.lit(threshold), F.lit(False))


def with_quality_flags(df: DataFrame, accuracy: str = "accuracy",
                       reliable_at: float = settings.RELIABLE_ACCURACY,
                       usable_at: float = settings.USABLE_ACCURACY) -> DataFrame:
    """Adds is_reliable (accuracy >= 80) and is_usable (>= 50); NULL gives false."""
    return df.withColumns({
        "is_reliable": reliable(F.col(accuracy), reliable_at),
        "is_usable": reliable(F.col(accuracy), usable_at),
    })


def is_train(ts: Column, test_start: _dt.datetime = settings.TEST_START) -> Column:
    """Training hours are those before the test start; the test period is open-ended."""
    return ts < wall_clock(test_start)


def with_temporal_split(df: DataFrame, test_start: _dt.datetime = settings.TEST_START,
                        ts: str = "ts") -> DataFrame:
    """Adds the Boolean is_train."""
    return df.withColumn("is_train", is_train(F.col(ts), test_start))


def training_rows(master: DataFrame, features=settings.MODEL_FEATURES, target: str = "flow",
                  test_start: _dt.datetime = settings.TEST_START, min_rows: int = 100) -> DataFrame:
    """Master rows fit for fitting a model: training period, reliable, complete.

    Fails when fewer than ``min_rows`` rows qualify. The check reads at most
    ``min_rows`` rows.
    """
    needed = [target, *features]
    rows = master.where(is_train(F.col("ts"), test_start) & F.col("is_reliable")).na.drop(subset=needed)
    found = rows.limit(min_rows).count()
    if found < min_rows:
        raise ValueError(f"only {found} training rows qualify, at least {min_rows} are needed")
    return rows


def regularize_series(master: DataFrame, value: str = "flow", key: str = "sensor_id",
                      ts: str = "ts") -> DataFrame:
    """Each sensor's reliable values on a gap-free hourly grid, last value carried forward.

    The grid runs from the sensor's first to its last reliable, non-NULL
    value. Columns: sensor_id, ts, value.
    """
    good = master.where(F.col("is_reliable") & F.col(value).isNotNull()).select(
        F.col(key).alias("sensor_id"), F.col(ts).alias("ts"), F.col(value).alias("value"))
    spans = good.groupBy("sensor_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = spans.select(
        "sensor_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    filled = grid.join(good, ["sensor_id", "ts"], "left")
    w = Window.partitionBy("sensor_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("sensor_id", "ts", F.last("value", ignorenulls=True).over(w).alias("value"))
