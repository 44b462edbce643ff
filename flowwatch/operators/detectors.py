"""Statistical detectors and the alert rules built on score quantiles.

These detectors need no model fit: a robust z-score against the sensor's
median, the absolute change from the same hour a week earlier, and the
residual against the rolling mean scaled by the sensor's spread. They run
as built-in expressions, windows and aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators.features import is_train, reliable
from flowwatch.operators.ranking import percentile_value, with_scalar

MAD_SCALE = 1.4826


def gate(alert: Column, accuracy: Column, threshold: float = settings.ALERT_ACCURACY) -> Column:
    """Clears an alert unless the hour's accuracy is known and at least the threshold.

    A broken sensor is not a traffic anomaly.
    """
    return F.coalesce(alert, F.lit(False)) & reliable(accuracy, threshold)


def robust_zscore(df: DataFrame, value: str = "flow", key: str = "sensor_id") -> DataFrame:
    """Adds median, mad and score = |value - median| / (1.4826 * mad) per sensor.

    The divisor is 1.0 when the MAD is 0; a NULL value scores NULL. Both
    medians are exact. They run as window aggregates over one partitioning
    by sensor, which is bounded by the hours of the period.
    """
    w = Window.partitionBy(key)
    with_median = df.withColumn("median", F.median(value).over(w))
    with_mad = with_median.withColumn(
        "mad", F.median(F.abs(F.col(value) - F.col("median"))).over(w))
    deviation = F.abs(F.col(value) - F.col("median"))
    divisor = F.when(F.col("mad") == 0, F.lit(1.0)).otherwise(F.lit(MAD_SCALE) * F.col("mad"))
    return with_mad.withColumn("score", deviation / divisor)


def quantile_alerts(df: DataFrame, score: str, scored: Column, quantile: float,
                    accuracy: str = "accuracy", gated: bool = True) -> DataFrame:
    """Adds threshold (the exact quantile of ``score`` over scored rows) and alert.

    The alert is strict (score > threshold), needs a scored row and, when
    ``gated``, a reliable hour.
    """
    base = df.withColumn("_scored", scored)
    threshold = percentile_value(base.where(F.col("_scored")), score, quantile)
    out = with_scalar(base, threshold)
    alert = F.col("_scored") & (F.col(score) > F.col("threshold"))
    if gated:
        alert = gate(alert, F.col(accuracy))
    return out.withColumn("alert", F.coalesce(alert, F.lit(False))).drop("_scored")


def week_change_scores(master: DataFrame) -> DataFrame:
    """Score = |flow - lag_168h| where both are known; other rows score 0 and are not scored."""
    scored = F.col("flow").isNotNull() & F.col("lag_168h").isNotNull()
    return master.withColumns({
        "is_scored": scored,
        "score": F.when(scored, F.abs(F.col("flow") - F.col("lag_168h"))).otherwise(F.lit(0.0)),
    })


def contamination_alerts(scores: DataFrame, contamination: float = settings.CONTAMINATION,
                         score: str = "score", scored: str = "is_scored") -> DataFrame:
    """Alerts above the ``1 - contamination`` quantile of all scored rows, gated.

    The quantile covers every scored row, test and unreliable hours
    included.
    """
    return quantile_alerts(scores, score, F.col(scored), 1.0 - contamination)


def residual_scores(df: DataFrame, prediction: str = "prediction", target: str = "flow",
                    test_start: _dt.datetime = settings.TEST_START,
                    cut: float = settings.FORECAST_CUT, key: str = "sensor_id") -> DataFrame:
    """Scores forecast residuals by each sensor's training residual spread.

    ``residual = target - prediction`` on complete rows. ``sigma`` is the
    sample std of a sensor's complete training residuals, reliability
    ignored; where it is NULL or 0 it takes the median of the known sigmas,
    each sensor weighted by its number of rows. ``score = |residual| /
    sigma``; incomplete rows score 0 with no prediction. A sigma still 0
    scores 0 for a zero residual and infinity otherwise. ``alert`` is
    ``score > cut`` on a reliable hour.
    """
    complete = F.col(target).isNotNull() & F.col(prediction).isNotNull()
    rows = df.withColumns({
        "_complete": complete,
        prediction: F.when(complete, F.col(prediction)),
        "residual": F.when(complete, F.col(target) - F.col(prediction)),
    })
    per_sensor = rows.groupBy(key).agg(
        F.stddev_samp(F.when(F.col("_complete") & is_train(F.col("ts"), test_start),
                             F.col("residual"))).alias("_sigma"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # One row per sensor: the weighted median over sensors is a small aggregate.
    fallback = per_sensor.where(F.col("_sigma").isNotNull()).agg(
        F.percentile(F.col("_sigma"), F.lit(0.5), F.col("_rows")).alias("_fallback"))
    sigmas = with_scalar(per_sensor, fallback).select(
        key,
        F.when(F.col("_sigma").isNull() | (F.col("_sigma") == 0), F.col("_fallback"))
        .otherwise(F.col("_sigma")).alias("sigma"))
    scored = rows.join(sigmas, key, "left")
    magnitude = F.abs(F.col("residual"))
    score = (
        F.when(~F.col("_complete"), F.lit(0.0))
        .when(F.col("sigma") == 0, F.when(magnitude == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
        .otherwise(magnitude / F.col("sigma"))
    )
    scored = scored.withColumn("score", score)
    return scored.withColumn("alert", gate(F.col("score") > F.lit(cut), F.col("accuracy"))).drop("_complete")


def statistical_scores(master: DataFrame, digits: int = 6) -> DataFrame:
    """The three statistical detector scores used by the fast ensemble.

    score_b1 is the robust z-score of the flow, score_b2 the absolute
    change from 168 rows earlier, score_b3 the absolute residual against
    the rolling 24-row mean. Each is rounded to ``digits`` decimals so
    floating noise cannot split ties, and a missing score becomes 0.
    """
    z = robust_zscore(master).withColumnRenamed("score", "_z").drop("median", "mad")
    return z.withColumns({
        "score_b1": F.coalesce(F.round(F.col("_z"), digits), F.lit(0.0)),
        "score_b2": F.coalesce(F.round(F.abs(F.col("flow") - F.col("lag_168h")), digits), F.lit(0.0)),
        "score_b3": F.coalesce(F.round(F.abs(F.col("flow") - F.col("rolling_mean_24h")), digits),
                               F.lit(0.0)),
    }).drop("_z")
