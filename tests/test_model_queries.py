"""The jobs behind the model detectors on the smallest tables, against the tables that they build on."""

import functools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.plans import evaluation, models, tables

KEY = ["sensor_id", "ts"]
START = pd.Timestamp(settings.TEST_START)


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    """The jobs are the same with a small forecast model, which is fitted much sooner."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "fitted_forecast", functools.partial(models.fitted_forecast, max_iter=8))
        yield


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def master(spark, small):
    return tables.master_table(spark, small).toPandas().set_index(KEY).sort_index()


def frame(df):
    out = df.toPandas().set_index(KEY).sort_index()
    assert out.index.is_unique
    return out


def test_detectors_score_every_hour_and_gate_their_alerts(spark, small, master):
    for job in (models.seasonal_detector, models.isolation_detector, models.forecast_detector):
        found = frame(job(spark, small))
        assert found.index.equals(master.index) and found.score.notna().all() and found.alert.any()
        assert (master.accuracy[found.alert] >= 80).all()
    # The last one is the forecast detector.
    complete = master[["flow", *settings.MODEL_FEATURES]].notna().all(axis=1)
    assert (found.prediction.notna() == complete).all() and (found.score[~complete] == 0).all()
    residual = (master.flow - found.prediction)[complete]
    assert np.allclose(found.score[complete], residual.abs() / found.sigma[complete])


def test_isolation_alerts_are_the_highest_scores(spark, small, master):
    found = frame(models.isolation_detector(spark, small))
    complete = master[list(settings.MODEL_FEATURES)].notna().all(axis=1)
    assert (found.is_scored == complete).all()
    cut = np.percentile(found.score[complete], 98)
    assert found.threshold.iloc[0] == pytest.approx(cut)
    assert (found.alert == (complete & (found.score > found.threshold) & (master.accuracy >= 80))).all()


def test_report_ranks_the_three_scores(spark, small, master):
    scores = pd.DataFrame({f"b{i}": frame(job(spark, small)).score for i, job in enumerate(
        (models.seasonal_detector, models.isolation_detector, models.forecast_detector), 1)})
    ranks = scores.rank(pct=True)
    best = ranks.max(axis=1)
    ts = best.index.get_level_values("ts")
    alert = (best > np.percentile(best[ts < START], 99)) & (master.accuracy >= 80)
    report = models.detect_and_report(spark, small).toPandas()
    assert report.sort_values(["ts", "score_ensemble", "sensor_id"], ascending=[True, False, True]).index.equals(report.index)
    report = report.set_index(KEY).sort_index()
    assert report.index.equals(best[alert].index) and np.allclose(report.score_ensemble, best[alert])
    assert np.allclose(report[[f"score_b{i}_norm" for i in (1, 2, 3)]], ranks[alert])


def test_explanations_name_three_features_of_complete_alerts(spark, small, master):
    found = models.explain_alerts(spark, small).toPandas()
    alerts = frame(models.model_alert_report(spark, small)).index
    complete = master.loc[alerts, list(settings.MODEL_FEATURES)].notna().all(axis=1)
    groups = found.sort_values("rank").groupby(KEY)
    assert len(groups) == complete.sum() and (groups.size() == 3).all()
    assert groups.influence.apply(lambda x: x.is_monotonic_decreasing and (x >= 0).all()).all()
    assert all(row.value == float(master.loc[(row.sensor_id, row.ts), row.feature]) for row in found.head(200).itertuples())


def test_one_injection_run_gives_all_measures(spark, small):
    truth = evaluation.injected_truth(spark, small, 100, settings.SEED).toPandas()
    scores = evaluation.model_rescored(spark, small, 100, settings.SEED).where(F.col("ts") >= F.lit(START)).toPandas()
    found = scores.merge(truth[[*KEY, "kind"]], on=KEY, how="left")
    label = found.kind.notna()
    (row,) = evaluation.injection_backtest(spark, small).collect()
    assert (row.n_rows, row.n_labels, row.n_alerts, row.tp) == (len(found), label.sum(), found.alert.sum(), (found.alert & label).sum())
    assert row.recall_by_kind == pytest.approx(found[label].groupby("kind").alert.mean().to_dict())
    compared = {r.detector: r for r in evaluation.model_ablation(spark, small).collect()}
    assert set(compared) == {"b1", "b2", "b3", "ensemble"} and compared["ensemble"].tp == row.tp
    (summary,) = evaluation.evaluate_system(spark, small).collect()
    assert summary.synthetic.tp == row.tp and len(summary.ablation) == 4
    learned = evaluation.learned_ensemble(spark, small).toPandas().set_index(["score", "period"])
    assert learned.n_labels.groupby("period").sum().sum() == 5 * label.sum()
    fit = learned.average_precision.xs("fit", level="period")
    assert fit["weighted"] >= fit[["b1", "b2", "b3"]].max()
