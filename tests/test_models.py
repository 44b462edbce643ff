"""Properties of the model detectors on small series built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.operators import density
from flowwatch.plans import models

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def test_model_scores_see_an_injected_spike(spark):
    rng = np.random.default_rng(5)
    rows = [(1, T0 + h * H, 100 + 50 * float(np.sin(2 * np.pi * h / 24)) + float(rng.normal()), 99.0) for h in range(24 * 28)]
    master = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, flow double, accuracy double").withColumn(
        "is_reliable", F.lit(True)).checkpoint()
    at = T0 + 600 * H
    spiked = master.withColumn("flow", F.when(F.col("ts") == at, 500.0).otherwise(F.col("flow")))
    forest = master.select("sensor_id", "ts", F.lit(0.0).alias("score"))
    predictions = master.select("sensor_id", "ts", F.col("flow").alias("prediction"))
    clean, changed = (models.model_ensemble(m, forest, predictions).where(F.col("ts") == at).first() for m in (master, spiked))
    assert changed.score_b1 > 3.5 > clean.score_b1
    assert changed.score_b3 > clean.score_b3 == 0
    assert changed.score_ensemble == 1


def test_forecasts_close_gaps_and_are_never_negative(spark):
    rows = [(1, T0, 5.0, 9.0), (1, T0 + H, None, 9.0), (1, T0 + 2 * H, None, -3.0), (1, T0 + 3 * H, None, None)]
    df = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, flow double, prediction double")
    got = models.filled_counts(df.drop("prediction"), df.drop("flow")).orderBy("ts").collect()
    assert [(r.flow_filled, r.is_forecast) for r in got] == [(5.0, False), (9.0, True), (0.0, True), (None, False)]


def test_density_scores_equal_the_plain_formula(spark, monkeypatch):
    monkeypatch.setattr(density, "BLOCK", 150)
    monkeypatch.setattr(density, "SLICE", 64)
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(size=(400, 3)), rng.normal(size=(60, 3)) * 0.1 + 6, [[3.0, 3.0, 3.0]], np.repeat([[1.0, 1, 1]], 9, 0)])
    training = np.arange(len(points)) % 4 > 0
    df = spark.createDataFrame([(i, p.tolist(), bool(t)) for i, (p, t) in enumerate(zip(points, training, strict=True))],
                               "id long, point array<double>, is_training boolean").repartition(3)
    far = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    far[:, ~training] = np.inf
    np.fill_diagonal(far, np.inf)
    near = np.argsort(far, axis=1, kind="stable")[:, :12]
    width = np.take_along_axis(far, near, 1).max(axis=1)
    dense = 1 / (1e-10 + np.maximum(width[near], np.take_along_axis(far, near, 1)).mean(axis=1))
    scores = {row.id: row.score for row in density.density_scores(df, 12).collect()}
    assert scores == pytest.approx(dict(enumerate(dense[near].mean(axis=1) / dense)), rel=1e-6)
    assert max(scores, key=scores.get) == 460


def test_scores_are_joined_before_they_are_ranked(spark, monkeypatch):
    master = spark.createDataFrame([(1, T0, 90.0), (1, T0 + H, 90.0)], "sensor_id long, ts timestamp_ntz, accuracy double")
    scores = spark.createDataFrame([(1, T0, 1.0, 2.0, 3.0)],
                                   "sensor_id long, ts timestamp_ntz, score_b1 double, score_b2 double, score_b3 double")
    out = {r.ts: r for r in models.combined_scores(master, scores).collect()}
    assert out[T0].score_ensemble == 1.0 and out[T0 + H].score_ensemble == 0.5
    ranked = []
    monkeypatch.setattr(models.ensemble, "ensemble_scores", ranked.append)
    models.combined_scores(master, scores)
    assert "Join" not in ranked[0]._jdf.queryExecution().optimizedPlan().toString()
