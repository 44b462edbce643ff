"""Model-based detectors and the full detect-and-report job.

B1 decomposes each sensor's regularized series with robust STL and scores
the residual by its robust z-score. B2 is an isolation forest over the
calendar, lag and weather features. B3 forecasts the flow with boosted
trees and scores the residual by the sensor's training spread. Their
scores feed the same rank ensemble and calibrated alert rule as the fast
statistical detectors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators import density, detectors, ensemble, episodes, features, forecast, iforest, stl
from flowwatch.operators.ranking import percentile_value, with_scalar
from flowwatch.plans import alerting, tables
from flowwatch.session import work_dir
from flowwatch.sources import store

KEY = ["sensor_id", "ts"]


def seasonal_components(master: DataFrame, period: int = settings.SEASONAL_PERIOD) -> DataFrame:
    """STL of every sensor with at least two periods of reliable values."""
    grid = features.regularize_series(master)
    counts = master.where(F.col("is_reliable") & F.col("flow").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_values"))
    return stl.decompose_sensors(grid, period, counts=counts)


def seasonal_scores(master: DataFrame, cut: float = settings.SEASONAL_CUT,
                    components: DataFrame | None = None) -> DataFrame:
    """B1 on every master row: score (0 outside a sensor's fitted span) and gated alert."""
    components = seasonal_components(master) if components is None else components
    parts = components.select(*KEY, F.col("score").alias("_stl_score"))
    joined = master.join(parts, KEY, "left")
    score = F.coalesce(F.when(~F.isnan("_stl_score"), F.col("_stl_score")), F.lit(0.0))
    return joined.withColumn("score", score).withColumn(
        "alert", detectors.gate(F.col("score") > F.lit(cut), F.col("accuracy"))).drop("_stl_score")


def isolation_scores(master: DataFrame, contamination: float = settings.CONTAMINATION,
                     n_trees: int = settings.N_TREES, seed: int = settings.SEED,
                     test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """B2: forest fitted on training rows; score = s(x) - q, with q the 98th percentile of s on them.

    Incomplete rows score 0 and are not scored. Alerts lie above the
    1 - contamination quantile of all scored rows, gated.
    """
    complete = [f"{name} IS NOT NULL" for name in settings.MODEL_FEATURES]
    # The forest needs no count, only the features.
    train = master.where(features.is_train(F.col("ts"), test_start) & F.col("is_reliable")).where(" AND ".join(complete))
    model = iforest.fit(train, n_trees=n_trees, seed=seed)
    scored = iforest.score(master, model, "_s").checkpoint()
    train_keys = train.select(*KEY).withColumn("_fit", F.lit(True))
    fitted = scored.join(train_keys, KEY, "left_semi")
    q = percentile_value(fitted, "_s", 1.0 - contamination, "_q")
    out = with_scalar(scored, q).withColumns({
        "is_scored": F.col("_s").isNotNull(),
        "score": F.coalesce(F.col("_s") - F.col("_q"), F.lit(0.0)),
    }).drop("_s", "_q")
    return detectors.contamination_alerts(out, contamination)


def fitted_forecast(master: DataFrame, max_iter: int = settings.N_TREES, seed: int = settings.SEED,
                    test_start: _dt.datetime = settings.TEST_START) -> PipelineModel:
    """Boosted trees fitted on training rows."""
    return forecast.fit(features.training_rows(master, test_start=test_start), max_iter=max_iter, seed=seed)


def density_rows(master: DataFrame, k: int = 20, contamination: float = settings.CONTAMINATION,
                 test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """Scores every hour by how isolated its flow and context lie among training hours; incomplete ones score 0."""
    names = ["flow", *settings.MODEL_FEATURES]
    train = features.training_rows(master, test_start=test_start)
    points = density.standardized(master, train, names).withColumns({
        "id": F.monotonically_increasing_id(), "is_training": features.is_train(F.col("ts"), test_start) & F.col("is_reliable")})
    # The ids are fixed by storing them.
    points = points.select("id", *KEY, "accuracy", "point", "is_training").checkpoint()
    scores = density.density_scores(points.where("point IS NOT NULL"), k)
    scored = points.join(scores, "id", "left").withColumns({
        "is_scored": F.col("point").isNotNull(), "score": F.coalesce("score", F.lit(0.0))})
    return detectors.contamination_alerts(scored, contamination).select(*KEY, "score", "is_scored", "threshold", "alert")


def forecasts(master: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """(sensor_id, ts, prediction) of the boosted trees, by default fitted anew.

    Every hour with all features has a forecast, whether it was counted or not.
    """
    return forecast.predict(master, fitted_forecast(master) if model is None else model).select(*KEY, "prediction")


def forecast_scores(master: DataFrame, predictions: DataFrame,
                    test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """B3: residuals of the forecasts, scored by each sensor's training spread."""
    return detectors.residual_scores(master.join(predictions, KEY, "left"), "prediction", test_start=test_start)


def model_ensemble(master: DataFrame, isolation: DataFrame | None = None,
                   predictions: DataFrame | None = None) -> DataFrame:
    """Master rows with the scores of the three models and the ensemble score.

    isolation, predictions: results of ``isolation_scores`` and ``forecasts``
    on a panel with the same features and training rows; both models read
    nothing else, so they needn't be fitted again. By default they are.
    """
    isolation = isolation_scores(master) if isolation is None else isolation
    predictions = forecasts(master) if predictions is None else predictions
    scored = master
    for name, part in (("b1", seasonal_scores(master)), ("b2", isolation), ("b3", forecast_scores(master, predictions))):
        scored = scored.join(part.select(*KEY, F.col("score").alias(f"score_{name}")), KEY, "left")
    # The ensemble reads the scores four times.
    return ensemble.ensemble_scores(scored.checkpoint())


def _stored(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    master = tables.master_table(spark, data_dir)
    path = work_dir(spark, name, store.input_signature(master))
    return store.materialize(spark, path, lambda: build(master))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust weekly STL of each sensor's regularized hourly series."""
    return _stored(spark, data_dir, "seasonal_decompose", seasonal_components)


def seasonal_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """B1 scores and gated alerts on every master row."""
    components = seasonal_decompose(spark, data_dir)
    return _stored(spark, data_dir, "seasonal_detector",
                   lambda m: seasonal_scores(m, components=components).select(
                       *KEY, "flow", "accuracy", "score", "alert"))


def isolation_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2 scores, scored flags, threshold and gated alerts on every master row."""
    return _stored(spark, data_dir, "isolation_detector",
                   lambda m: isolation_scores(m).select(*KEY, "score", "is_scored", "threshold", "alert"))


def density_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alternative to the isolation forest that also sees the flow."""
    return _stored(spark, data_dir, "density_detector", density_rows)


def forecast_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The boosted trees of the forecast detector, fitted once and stored."""
    master = tables.master_table(spark, data_dir)
    path = work_dir(spark, "forecast_model", store.input_signature(master))
    return store.stored_model(spark, path, lambda: fitted_forecast(master))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forecasts of every master row."""
    return _stored(spark, data_dir, "forecasts", lambda m: forecasts(m, forecast_model(spark, data_dir)))


def forecast_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """B3 predictions, residuals, sigma, scores and gated alerts on every master row."""
    return _stored(spark, data_dir, "forecast_detector",
                   lambda m: forecast_scores(m, forecast_table(spark, data_dir)).select(
                       *KEY, "flow", "prediction", "residual", "sigma", "score", "alert"))


def filled_counts(master: DataFrame, predictions: DataFrame) -> DataFrame:
    """Flows with missing hours taken from the forecast; a negative forecast counts as 0."""
    return master.select(*KEY, "flow").join(predictions, KEY, "left").withColumns({
        "flow_filled": F.coalesce("flow", F.greatest("prediction", F.when(F.col("prediction").isNotNull(), F.lit(0.0)))),
        "is_forecast": F.col("flow").isNull() & F.col("prediction").isNotNull(),
    })


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master's flows with gaps closed by the forecast, so timelines and totals are whole."""
    return filled_counts(tables.master_table(spark, data_dir), forecast_table(spark, data_dir))


def influences(alerts: DataFrame, master: DataFrame, train: DataFrame, model: PipelineModel,
               names: Sequence[str] = settings.MODEL_FEATURES, top: int = 3) -> DataFrame:
    """The ``top`` features that most shaped the expected flow of each alert.

    Each feature in turn takes its median over the training rows while all
    others stay; how much the forecast changes is its influence. All variants
    of all alerts are forecast in one pass. Alerts with a missing feature have
    no forecast and are left out. Columns: sensor_id, ts, rank, feature,
    value, influence.
    """
    numbers = [F.col(name).cast("double").alias(name) for name in names]
    # One row of medians; the master holds a bounded number of sensors.
    typical = train.select(*numbers).agg(*[F.median(name).alias(f"typical_{name}") for name in names])
    hours = master.join(alerts.select(*KEY), KEY, "left_semi").select(*KEY, *numbers)
    expected = forecast.predict(hours, model, names, "expected").where(F.col("expected").isNotNull())
    kept = F.struct(*names)
    variants = with_scalar(expected, typical).withColumn("kept", kept).withColumn(
        "feature", F.explode(F.array(*[F.lit(name) for name in names])))
    values = F.create_map(*[part for name in names for part in (F.lit(name), F.col(f"kept.{name}"))])
    changed = variants.withColumn("value", values[F.col("feature")]).withColumns(
        {name: F.when(F.col("feature") == name, F.col(f"typical_{name}")).otherwise(F.col(name)) for name in names})
    compared = forecast.predict(changed, model, names, "otherwise").withColumn(
        "influence", F.abs(F.col("expected") - F.col("otherwise")))
    order = Window.partitionBy(*KEY).orderBy(F.desc("influence"), "feature")
    return compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        *KEY, "rank", "feature", "value", "influence")


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features behind the expected flow of each delivered alert, so that an analyst can check it."""
    master = tables.master_table(spark, data_dir)
    return influences(model_alert_report(spark, data_dir), master, features.training_rows(master), forecast_model(spark, data_dir))


def model_scorer(spark: SparkSession, data_dir: str):
    """Scores a panel whose flows differ from the stored master's in test hours only."""
    isolation, predictions = isolation_detector(spark, data_dir), forecast_table(spark, data_dir)
    return lambda master: model_ensemble(master, isolation, predictions)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three model detectors aligned on the master key."""
    frames = {
        "b1": seasonal_detector(spark, data_dir),
        "b2": isolation_detector(spark, data_dir),
        "b3": forecast_detector(spark, data_dir),
    }
    return ensemble.align_scores(tables.master_table(spark, data_dir), frames)


def combined_scores(master: DataFrame, scores: DataFrame) -> DataFrame:
    """The ensemble over every master row, with 0 for a missing score."""
    rows = master.select(*KEY, "accuracy").join(scores, KEY, "left")
    # The ensemble reads the scores many times; unless they are stored first,
    # each time joins all detectors anew and sends their tables through the driver.
    return ensemble.ensemble_scores(rows.checkpoint())


def model_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert report of the three models, stored as a table and written as CSV."""
    master = tables.master_table(spark, data_dir)
    signature = store.input_signature(master, params="models")
    scores = store.materialize(spark, work_dir(spark, "model_ensemble", signature),
                               lambda: combined_scores(master, model_scores(spark, data_dir)))
    report = alerting.alert_report_frame(ensemble.calibrated_alerts(scores), scores, master)
    stored = store.materialize(spark, work_dir(spark, "model_alert_report", signature), lambda: report)
    ordered = stored.orderBy(F.asc("ts"), F.desc("score_ensemble"), F.asc("sensor_id"))
    alerting.export_once(spark, ordered, "model_alert_report", signature)
    return ordered


def detect_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the master with the three models and returns the gated alert report.

    The report and the episodes of the test period are also written as CSV.
    """
    report = model_alert_report(spark, data_dir)
    found = episodes.alert_episodes(report.where(~features.is_train(F.col("ts"))))
    signature = store.input_signature(tables.master_table(spark, data_dir), params="models")
    alerting.export_once(spark, found.orderBy("sensor_id", "start_ts"), "model_alert_episodes", signature)
    return report
