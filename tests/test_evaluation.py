"""The ablation run against a brute-force computation over the same rescored rows."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from flowwatch.operators import injection
from flowwatch.plans import evaluation, tables


def _average_precision(score: pd.Series, label: pd.Series) -> float:
    frame = pd.DataFrame({"s": score.to_numpy(), "y": label.to_numpy()}).dropna(subset=["s"])
    total = frame["y"].sum()
    ap = 0.0
    for t, pos_at in frame.groupby("s")["y"].sum().items():
        above = frame[frame["s"] >= t]
        ap += pos_at * above["y"].sum() / len(above)
    return ap / total


def test_weights_are_learned_on_early_hours_only(spark):
    """The first score ranks early anomalies best, the third later ones."""
    rng = np.random.default_rng(3)
    end = dt.datetime(2025, 12, 1)
    rows = []
    for h in range(-400, 400):
        label = int(h % 20 == 0)
        own, noise = (label + rng.uniform(0, 1)) / 2, rng.uniform(size=2)
        scores = (own, *noise) if h < 0 else (*noise, own)
        rows.append((1, end + dt.timedelta(hours=h), label, float(max(scores)), *map(float, scores)))
    schema = "sensor_id long, ts timestamp_ntz, label int, score_ensemble double, score_b1_norm double, score_b2_norm double, score_b3_norm double"
    found = {(r.score, r.period): r for r in evaluation.compared_ensembles(spark.createDataFrame(rows, schema), end).collect()}
    assert len(found) == 10 and all((r.n_rows, r.n_labels) == (400, 20) for r in found.values())
    weighted = found["weighted", "fit"]
    assert weighted.weight_b1 > 0.6 and weighted[2:5] == found["weighted", "judge"][2:5]
    assert sum(weighted[2:5]) == pytest.approx(1) and found["max", "fit"].weight_b1 is None
    for (score, period), row in found.items():
        part = pd.DataFrame([r for r in rows if (r[1] < end) == (period == "fit")])
        weights = row[2:5] if row.weight_b1 is not None else None
        value = part[3] if weights is None else sum(w * part[4 + i] for i, w in enumerate(weights))
        assert row.average_precision == pytest.approx(_average_precision(value, part[2]))
        assert period == "judge" or weighted.average_precision >= row.average_precision or score == "max"


def test_delay_until_the_first_alert(spark):
    start = dt.datetime(2025, 10, 5, 8)
    segments = spark.createDataFrame([(1, start, 4, "shift"), (2, start, 3, "shift"), (3, start, 1, "drop")],
                                     "sensor_id long, start_ts timestamp_ntz, duration_hours int, kind string")
    alerts = [(1, 2, True), (1, 3, True), (1, 4, True), (2, 0, False), (3, 0, True)]
    scores = spark.createDataFrame([(s, start + dt.timedelta(hours=h), a) for s, h, a in alerts], "sensor_id long, ts timestamp_ntz, alert boolean")
    found = {r.kind: (r.n_segments, r.n_hours, r.n_hit, r.n_found, r.mean_delay, round(r.recall, 3)) for r in
             evaluation.delays(segments, scores).collect()}
    assert found == {"shift": (2, 7, 2, 1, 2.0, 0.286), "drop": (1, 1, 1, 1, 0.0, 1.0), "spike": (0, 0, 0, 0, None, 0.0),
                     "zero_plateau": (0, 0, 0, 0, None, 0.0)}


def test_segments_start_at_any_hour(spark):
    start = dt.datetime(2025, 10, 1)
    master = spark.range(40).selectExpr("id AS sensor_id", "true AS is_reliable").crossJoin(
        spark.range(-48, 24 * 20).selectExpr("id AS h")).selectExpr(
        "sensor_id", "is_reliable", f"TIMESTAMP_NTZ '{start}' + make_dt_interval(0, CAST(h AS INT)) AS ts")
    found = injection.sample_segments(master, n=400).collect()
    assert len(found) == 400 and {row.start_ts.hour for row in found} == set(range(24)) and min(row.start_ts for row in found) >= start


def test_repeated_runs_share_the_models_and_keep_their_seeds(spark, monkeypatch):
    """Only the run of seed 43 raises an alert; the models come first and once."""
    start, fitted = dt.datetime(2025, 11, 1), []
    segments = spark.createDataFrame([("spike", 1, start, 1)], "kind string, sensor_id long, start_ts timestamp_ntz, duration_hours int")
    monkeypatch.setattr(evaluation.tables, "master_table", lambda *_: None)
    monkeypatch.setattr(evaluation.models, "model_scorer", lambda *_: fitted.append("models"))
    monkeypatch.setattr(evaluation.injection, "sample_segments", lambda *_, **__: segments)
    monkeypatch.setattr(evaluation, "model_rescored", lambda session, folder, n, seed: session.createDataFrame(
        [(1, start, seed == 43)], "sensor_id long, ts timestamp_ntz, alert boolean"))
    got = {(r.seed, r.kind): r.n_hit for r in evaluation.repeated_backtest(spark, "", seeds=(42, 43)).collect()}
    assert len(got) == 8 and got[43, "spike"] == 1 and got[42, "spike"] == 0 and fitted == ["models"]
