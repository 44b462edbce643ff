"""Combining detector scores and turning the combined score into alerts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators.detectors import gate
from flowwatch.operators.features import is_train
from flowwatch.operators.ranking import (
    average_rank_table,
    percentile_value,
    rank_normalize,
    with_scalar,
)

DETECTORS = ("b1", "b2", "b3")

__all__ = ["DETECTORS", "align_scores", "calibrated_alerts", "ensemble_scores", "gate_alerts",
           "percentile_alerts", "rank_normalize"]


def ensemble_scores(scores: DataFrame, detectors: Sequence[str] = DETECTORS) -> DataFrame:
    """Adds score_<d>_norm for every detector and score_ensemble, their maximum.

    Each score is first made comparable by its average rank over the whole
    table (all sensors, both periods) divided by the row count; a missing
    score counts as 0.
    """
    base = scores.withColumns({f"score_{d}": F.coalesce(F.col(f"score_{d}"), F.lit(0.0)) for d in detectors})
    # Every rank table is computed from the same base and joined back to it,
    # so the plan grows linearly with the number of detectors.
    out = base
    for d in detectors:
        table = average_rank_table(base, f"score_{d}").select(
            F.col(f"score_{d}").alias(f"_key_{d}"), F.col("_rank_norm").alias(f"score_{d}_norm"))
        out = out.join(table, F.col(f"score_{d}").cast("double") == F.col(f"_key_{d}"), "left").drop(f"_key_{d}")
    return out.withColumn("score_ensemble", F.greatest(*[F.col(f"score_{d}_norm") for d in detectors]))


def percentile_alerts(df: DataFrame, percentile: float = settings.ENSEMBLE_PERCENTILE,
                      score: str = "score_ensemble") -> DataFrame:
    """Adds threshold (the percentile of the score over all rows) and ungated alert."""
    threshold = percentile_value(df, score, percentile / 100.0)
    out = with_scalar(df, threshold)
    return out.withColumn("alert", F.coalesce(F.col(score) > F.col("threshold"), F.lit(False)))


def calibrated_alerts(df: DataFrame, percentile: float = settings.ENSEMBLE_PERCENTILE,
                      test_start: _dt.datetime = settings.TEST_START,
                      score: str = "score_ensemble", accuracy: str = "accuracy") -> DataFrame:
    """The delivered rule: threshold at a percentile of training scores, alerts gated.

    The threshold covers every training row, unreliable ones included;
    alerts need score > threshold and a reliable hour, in both periods.
    """
    threshold = percentile_value(df.where(is_train(F.col("ts"), test_start)), score, percentile / 100.0)
    out = with_scalar(df, threshold)
    return out.withColumn("alert", gate(F.col(score) > F.col("threshold"), F.col(accuracy)))


def gate_alerts(df: DataFrame, alert: str = "alert", accuracy: str = "accuracy") -> DataFrame:
    """Adds raw_alert (the input alert) and gated_alert (only on reliable hours)."""
    return df.withColumns({
        "raw_alert": F.coalesce(F.col(alert), F.lit(False)),
        "gated_alert": gate(F.col(alert), F.col(accuracy)),
    })


def align_scores(rows: DataFrame, frames: dict[str, DataFrame], key: Sequence[str] = ("sensor_id", "ts")) -> DataFrame:
    """The outputs of all detectors beside the key of each of ``rows``, which every detector has scored.

    ``frames`` maps a detector name to a DataFrame with the key, ``score``
    and ``alert``. The result holds score_<name> (NULL where absent) and
    alert_<name> (false where absent or NULL).
    """
    key = list(key)
    out = rows.select(*key)
    for name, frame in frames.items():
        part = frame.select(*key, F.col("score").alias(f"score_{name}"),
                            F.col("alert").alias(f"alert_{name}"))
        out = out.join(part, key, "left")
    return out.withColumns({f"alert_{n}": F.coalesce(F.col(f"alert_{n}"), F.lit(False)) for n in frames})
