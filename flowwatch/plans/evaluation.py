"""Evaluation without real labels: injected anomalies, known events, stability, ablation.

A run injects labelled anomalies into the test hours of the master, scores
the perturbed panel again, alerts above the 99th percentile of all rows on
reliable hours, and measures the alerts against the labels per
sensor-hour. Known events and the threshold stability use the clean scores.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators import ensemble, injection, matching, metrics, setops
from flowwatch.operators.detectors import gate
from flowwatch.operators.features import is_train
from flowwatch.functions.calendar import wall_clock
from flowwatch.operators.ranking import percentile_value, with_scalar
from flowwatch.plans import alerting, models, tables
from flowwatch.session import work_dir
from flowwatch.sources import store

Scorer = Callable[[DataFrame], DataFrame]


def injected_master(master: DataFrame, truth: DataFrame) -> DataFrame:
    """The master with each labelled hour's flow replaced by its injected value.

    Lags and rolling features keep describing the clean series.
    """
    injected = injection.inject_anomalies(master, truth)
    return injected.withColumn("flow", F.col("flow_injected")).drop("flow_injected", "injected_raw", "kind")


def rescore(master: DataFrame, scorer: Scorer = alerting.stand_in_ensemble,
            percentile: float = settings.ENSEMBLE_PERCENTILE) -> DataFrame:
    """Ensemble scores of a panel with alerts above a percentile of all rows, gated."""
    # A reliable checkpoint in the shared checkpoint folder cuts the lineage
    # of the scores, which later steps read several times.
    scored = scorer(master).checkpoint()
    alerts = ensemble.percentile_alerts(scored, percentile)
    return alerts.withColumn("alert", gate(F.col("alert"), F.col("accuracy")))


def sample_segments(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """Up to n disjoint, wholly reliable runs of test hours with a random kind and intensity."""
    return injection.sample_segments(tables.master_table(spark, data_dir), n=n, seed=seed)


def anomaly_records(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """Each drawn segment with the original and unrounded injected values of its hours."""
    master = tables.master_table(spark, data_dir)
    segments = injection.sample_segments(master, n=n, seed=seed)
    injected = injection.inject_anomalies(master, injection.expand_truth(segments))
    return injection.anomaly_records(injected, segments)


def injection_backtest(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """Inject anomalies into test hours, rescore with the three models, gate and measure: one row of metrics.

    Columns: the alert metrics, average_precision and recall_by_kind (a map
    from anomaly kind to recall).
    """
    return metrics_record(metrics.label_scores(
        model_rescored(spark, data_dir, n, seed), injected_truth(spark, data_dir, n, seed)))


def injected_truth(spark: SparkSession, data_dir: str, n: int, seed: int) -> DataFrame:
    """The labelled hours of one injection run, stored once."""
    master = tables.master_table(spark, data_dir)
    path = work_dir(spark, "injected_truth", store.input_signature(master, params=f"{n}-{seed}"))
    return store.materialize(spark, path, lambda: injection.expand_truth(injection.sample_segments(master, n=n, seed=seed)))


def model_rescored(spark: SparkSession, data_dir: str, n: int, seed: int) -> DataFrame:
    """The injected panel scored by the three models and their ensemble, stored once for all measures."""
    master = tables.master_table(spark, data_dir)
    path = work_dir(spark, "model_rescored", store.input_signature(master, params=f"{n}-{seed}"))
    return store.materialize(spark, path, lambda: rescore(
        injected_master(master, injected_truth(spark, data_dir, n, seed)), models.model_scorer(spark, data_dir)))


def metrics_record(labelled: DataFrame) -> DataFrame:
    """Alert metrics, average precision and recall per kind as one row."""
    base = metrics.alert_metrics(labelled)
    ap = metrics.average_precision(labelled)
    by_kind = metrics.recall_by_kind(labelled).agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "recall"))).alias("recall_by_kind"))
    return with_scalar(with_scalar(base, ap), by_kind)


def ablation_frame(master: DataFrame, truth: DataFrame, test_start: _dt.datetime = settings.TEST_START,
                   percentile: float = settings.ENSEMBLE_PERCENTILE) -> DataFrame:
    """Each detector alone against the ensemble on the injected test hours.

    A detector alerts above the percentile of its own raw score over
    training rows, on reliable hours; the ensemble keeps its alerts (the
    percentile of all rows, gated). One row per detector.
    """
    return compared(rescore(injected_master(master, truth)), truth, test_start, percentile)


def compared(scores: DataFrame, truth: DataFrame, test_start: _dt.datetime = settings.TEST_START,
             percentile: float = settings.ENSEMBLE_PERCENTILE) -> DataFrame:
    """Counts and measures of each detector and the ensemble over rescored rows."""
    rows = []
    for name in ("b1", "b2", "b3"):
        score = f"score_{name}"
        # The rescored table already carries the ensemble threshold, so the
        # detector's own threshold gets a name of its own.
        threshold = percentile_value(scores.where(is_train(F.col("ts"), test_start)), score,
                                     percentile / 100.0, output="_own_threshold")
        alerted = with_scalar(scores, threshold).withColumn(
            "_alert", gate(F.col(score) > F.col("_own_threshold"), F.col("accuracy")))
        labelled = metrics.label_scores(alerted, truth, test_start, score=score, alert="_alert")
        rows.append((name, labelled))
    rows.append(("ensemble", metrics.label_scores(scores, truth, test_start)))
    out = None
    for name, labelled in rows:
        part = with_scalar(metrics.alert_metrics(labelled), metrics.average_precision(labelled)) \
            .select(F.lit(name).alias("detector"), "n_rows", "n_labels", "n_alerts", "tp", "precision", "recall",
                    "f_beta", "average_precision", "alert_rate")
        out = part if out is None else out.unionByName(part)
    return out


def ablation(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """Each fast detector alone and their ensemble, the one behind the daily report, on one injection run."""
    return ablation_frame(tables.master_table(spark, data_dir), injected_truth(spark, data_dir, n, seed))


def model_ablation(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """Each of the three models alone and their ensemble on one injection run, also written as CSV."""
    signature = store.input_signature(tables.master_table(spark, data_dir), params=f"{n}-{seed}")
    stored = store.materialize(
        spark, work_dir(spark, "model_ablation", signature),
        lambda: compared(model_rescored(spark, data_dir, n, seed), injected_truth(spark, data_dir, n, seed)))
    alerting.export_once(spark, stored, "model_ablation", signature)
    return stored


def weight_choices(steps: int, near: tuple[float, ...] | None = None, reach: float = 1.0) -> list[tuple[float, float, float]]:
    """Weights of three scores that add up to 1, in steps of 1 / ``steps``; with ``near`` only those within ``reach``."""
    grid = [(i / steps, j / steps, (steps - i - j) / steps) for i in range(steps + 1) for j in range(steps + 1 - i)]
    return [w for w in grid if near is None or all(abs(a - b) <= reach + 1e-9 for a, b in zip(w, near, strict=True))]


def best_weights(labelled: DataFrame) -> tuple[float, float, float]:
    """The weights whose weighted score has the highest average precision, the first in order on a tie.

    labelled: ``score_b1_norm`` to ``score_b3_norm`` and ``label``. A coarse
    grid that holds each single score is refined once around its best point.
    All choices of a grid are measured in one pass; only their measures, one
    row each, come back.
    """
    choice: tuple[float, ...] | None = None
    for steps, reach in ((10, 1.0), (50, 0.1)):
        choices = weight_choices(steps, choice, reach)
        options = F.array(*[F.struct(F.lit(i).alias("choice"), *[F.lit(w).alias(f"w{k}") for k, w in enumerate(ws, 1)])
                            for i, ws in enumerate(choices)])
        tried = labelled.select("label", *[f"score_b{k}_norm" for k in (1, 2, 3)], F.inline(options))
        scored = tried.select("choice", "label", sum(F.col(f"w{k}") * F.col(f"score_b{k}_norm") for k in (1, 2, 3)).alias("score"))
        found = metrics.average_precisions(scored, ["choice"]).orderBy(F.desc_nulls_last("average_precision"), "choice").first()
        choice = choices[found["choice"] if found else 0]
    return choice


def compared_ensembles(labelled: DataFrame, fit_end: _dt.datetime) -> DataFrame:
    """Single scores, their largest and their weighted sum, on the hours they were fitted on and on later ones.

    labelled: test rows with ``score_ensemble``, the three normalised scores
    and ``label``. The weights are learned before ``fit_end`` only.
    """
    rows = labelled.withColumn("period", F.when(F.col("ts") < wall_clock(fit_end), "fit").otherwise("judge")).select(
        "period", "label", "score_ensemble", *[f"score_b{k}_norm" for k in (1, 2, 3)]).checkpoint()
    learned = best_weights(rows.where("period = 'fit'"))
    kinds = {"b1": (1.0, 0.0, 0.0), "b2": (0.0, 1.0, 0.0), "b3": (0.0, 0.0, 1.0), "max": None, "weighted": learned}

    def entry(name: str, weights: tuple | None):
        value = F.col("score_ensemble") if weights is None else sum(
            F.lit(w) * F.col(f"score_b{k}_norm") for k, w in enumerate(weights, 1))
        return F.struct(F.lit(name).alias("name"), value.alias("score"))

    scored = rows.select("period", "label", F.inline(F.array(*[entry(*kind) for kind in kinds.items()])))
    measured = scored.groupBy("name", "period").agg(F.count("*").alias("rows"), F.sum("label").alias("labels")).join(
        metrics.average_precisions(scored, ["name", "period"]), ["name", "period"])
    # Ten rows in any case, also where a period has no hours.
    frame = labelled.sparkSession.createDataFrame(
        [(name, period, *(weights or (None,) * 3)) for name, weights in kinds.items() for period in ("fit", "judge")],
        "score string, period string, weight_b1 double, weight_b2 double, weight_b3 double")
    return frame.join(measured.withColumnRenamed("period", "of"), (F.col("score") == F.col("name")) & (F.col("period") == F.col("of")),
                      "left").select(*frame.columns, F.coalesce("rows", F.lit(0)).alias("n_rows"),
                                     F.coalesce("labels", F.lit(0)).alias("n_labels"), "average_precision")


def learned_ensemble(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED,
                     fit_end: _dt.datetime = settings.WEIGHTS_FIT_END) -> DataFrame:
    """How much each model should count in the ensemble, tested against the present one on later hours."""
    scores = model_rescored(spark, data_dir, n, seed)
    truth = injected_truth(spark, data_dir, n, seed).select("sensor_id", "ts", F.lit(1).alias("label"))
    labelled = scores.where(~is_train(F.col("ts"))).join(truth, ["sensor_id", "ts"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0)))
    return compared_ensembles(labelled, fit_end)


def delays(segments: DataFrame, scores: DataFrame) -> DataFrame:
    """For each kind how many segments and hours raised an alert, and how long after the start the first one came."""
    hours = segments.withColumn("delay", F.explode(F.sequence(F.lit(0), F.col("duration_hours") - 1))).select(
        "kind", "sensor_id", "start_ts", "delay", (F.col("start_ts") + F.make_dt_interval(hours=F.col("delay"))).alias("ts"))
    alerts = scores.where("alert").select("sensor_id", "ts", F.lit(True).alias("hit"))
    found = hours.join(alerts, ["sensor_id", "ts"], "left").groupBy("kind", "sensor_id", "start_ts").agg(
        F.count("*").alias("hours"), F.count("hit").alias("hits"), F.min(F.when(F.col("hit"), F.col("delay"))).alias("delay"))
    kinds = segments.sparkSession.createDataFrame([(kind,) for kind in injection.KINDS], "kind string")
    return kinds.join(found, "kind", "left").groupBy("kind").agg(
        F.count("start_ts").alias("n_segments"), F.coalesce(F.sum("hours"), F.lit(0)).alias("n_hours"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hit"), F.count("delay").alias("n_found"),
        F.avg("delay").alias("mean_delay")).withColumn(
        "recall", F.coalesce(F.try_divide("n_hit", "n_hours"), F.lit(0.0)).cast("double"))


def repeated_backtest(spark: SparkSession, data_dir: str, n: int = 100, seeds: Sequence[int] = settings.BACKTEST_SEEDS) -> DataFrame:
    """The injection test once for each seed: how surely and how soon each kind of anomaly is found.

    The runs share the fitted models, which come first. Then all run at the
    same time, as each is a chain of small jobs that leaves most cores idle.
    """
    master = tables.master_table(spark, data_dir)
    models.model_scorer(spark, data_dir)
    with ThreadPool(len(seeds)) as pool:
        scores = pool.map(inheritable_thread_target(spark)(lambda seed: model_rescored(spark, data_dir, n, seed)), seeds)
    runs = [delays(injection.sample_segments(master, n=n, seed=seed), scored).select(
        F.lit(seed).alias("seed"), "kind", "n_segments", "n_hours", "n_hit", "recall", "n_found", "mean_delay")
        for seed, scored in zip(seeds, scores, strict=True)]
    return reduce(DataFrame.unionByName, runs)


def summary_record(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """The nested evaluation record; every part is a one-row DataFrame combined by broadcast."""
    master = tables.master_table(spark, data_dir)
    period = master.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("sensor_id").alias("n_sensors"))
    period = period.select(F.struct("first_ts", "last_ts", wall_clock(settings.TEST_START)
                                    .alias("test_start")).alias("period"), "n_sensors")
    synthetic = injection_backtest(spark, data_dir, n, seed).select(F.struct("*").alias("synthetic"))
    compared_models = model_ablation(spark, data_dir, n, seed).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("ablation"))
    hits = matching.event_hit_rate(alerting.match_events(spark, data_dir, export=False)) \
        .select(F.struct("*").alias("events"))
    matrix = alerting.stability_matrix(spark, data_dir, export=False)
    stability = matrix.agg(
        F.max(F.when((F.col("percentile_a") == 99.0) & (F.col("percentile_b") == 99.5), F.col("jaccard")))
        .alias("jaccard_p99_p995"),
        F.max(F.when((F.col("percentile_a") == 95.0) & (F.col("percentile_b") == 99.9), F.col("jaccard")))
        .alias("jaccard_p95_p999"),
    ).select(F.struct("*").alias("stability"))
    config = spark.range(1).select(F.create_map(
        F.lit("seed"), F.lit(str(seed)),
        F.lit("n_anomalies"), F.lit(str(n)),
        F.lit("percentile"), F.lit(str(settings.ENSEMBLE_PERCENTILE)),
        F.lit("alert_accuracy"), F.lit(str(settings.ALERT_ACCURACY)),
        F.lit("event_tolerance_hours"), F.lit(str(settings.EVENT_TOLERANCE_HOURS)),
        F.lit("beta"), F.lit(str(settings.BETA)),
    ).alias("settings"))
    out = period
    for part in (synthetic, compared_models, hits, stability, config):
        out = with_scalar(out, part)
    return out


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record: period, sensors, metrics, ablation, event hits, stability and settings."""
    return summary_record(spark, data_dir)


def evaluate_system(spark: SparkSession, data_dir: str, n: int = 100, seed: int = settings.SEED) -> DataFrame:
    """The whole evaluation: writes the metrics record as JSON, exports the ablation,
    event matches and stability matrix as CSV, and returns the summary record."""
    summary = summary_record(spark, data_dir, n, seed)
    signature = store.input_signature(tables.master_table(spark, data_dir), params=f"{n}-{seed}")
    path = work_dir(spark, "evaluation", signature)
    stored = store.materialize(spark, path, lambda: summary.coalesce(1))
    json_folder = work_dir(spark, "exports", "evaluation_json", signature)
    if store.latest_build(spark, f"{json_folder}/_done") is None:
        store.export_json(stored, f"{json_folder}/json-{store.uuid.uuid4().hex[:8]}")
        store.write_build(spark, spark.createDataFrame([("json",)], "name string"), f"{json_folder}/_done")
    alerting.match_events(spark, data_dir, export=True)
    alerting.stability_matrix(spark, data_dir, export=True)
    return stored
