"""Scoring, ensemble and alert jobs against their reference SQL."""

import pytest

from flowwatch.plans import alerting
from tests.compare import assert_same_result

KEY = ["sensor_id", "ts"]
CASES = [
    (alerting.robust_zscore, alerting.ZSCORE_SQL, KEY),
    (alerting.contamination_alerts, alerting.CONTAMINATION_SQL, KEY),
    (alerting.residual_scores, alerting.RESIDUAL_SQL, KEY),
    (alerting.forecast_mae, alerting.FORECAST_MAE_SQL, []),
    (alerting.align_scores, alerting.ALIGN_SQL, KEY),
    (alerting.ensemble_scores, alerting.ENSEMBLE_SQL, KEY),
    (alerting.rank_normalize, alerting.RANK_NORMALIZE_SQL, KEY),
    (alerting.percentile_alerts, alerting.PERCENTILE_ALERTS_SQL, KEY),
    (alerting.calibrated_alerts, alerting.CALIBRATED_SQL, KEY),
    (alerting.gate_alerts, alerting.GATE_SQL, KEY),
    (alerting.alert_rates, alerting.ALERT_RATES_SQL, ["detector", "split"]),
    (alerting.alert_report, alerting.ALERT_REPORT_SQL, KEY),
    (alerting.alert_episodes, alerting.EPISODES_SQL, ["sensor_id", "start_ts"]),
    (alerting.longest_episodes, alerting.LONGEST_EPISODES_SQL, ["sensor_id", "start_ts"]),
    (alerting.match_events, alerting.MATCH_SQL, ["event_id"]),
    (alerting.event_hit_rate, alerting.HIT_RATE_SQL, []),
    (alerting.alert_jaccard, alerting.JACCARD_SQL, []),
    (alerting.detector_agreement, alerting.AGREEMENT_SQL, ["detector_a", "detector_b"]),
    (alerting.detector_overlap, alerting.OVERLAP_SQL, ["region"]),
    (alerting.threshold_sweep, alerting.SWEEP_SQL, ["percentile"]),
    (alerting.stability_matrix, alerting.STABILITY_SQL, ["percentile_a", "percentile_b"]),
    (alerting.sensor_timeline, alerting.TIMELINE_SQL, KEY),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql, key):
    assert_same_result(job(spark, sf_dir), duck.sql(sql), key)


def test_report_order_and_gate(spark, sf_dir):
    rows = alerting.alert_report(spark, sf_dir).collect()
    assert rows, "the report has alerts"
    keys = [(r.ts, -r.score_ensemble, r.sensor_id) for r in rows]
    assert keys == sorted(keys)
    assert all(r.accuracy >= 80 for r in rows)
