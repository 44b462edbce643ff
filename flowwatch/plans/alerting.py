"""Jobs that score the master, combine scores and deliver alerts.

The fast path scores every hour with three statistical detectors (robust
z-score, change from a week earlier, residual against the rolling mean),
ranks each score over the whole table, takes the row-wise maximum and
calibrates the delivered threshold on training hours. The model-based
detectors in ``flowwatch.plans.models`` plug into the same ensemble.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators import detectors, ensemble, episodes, matching, setops
from flowwatch.operators.features import is_train
from flowwatch.plans import tables
from flowwatch.plans.common_sql import MASTER_WITH, with_ctes
from flowwatch.plans.ingest import EVENT_CATALOG_CTE
from flowwatch.sources import store
from flowwatch.sources.events import clean_event_catalog
from flowwatch.session import work_dir

KEY = ["sensor_id", "ts"]


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of each hourly flow against its sensor's median and MAD."""
    z = detectors.robust_zscore(tables.master_table(spark, data_dir))
    return z.select("sensor_id", "ts", "median", "mad", "score")


ZSCORE_CTE = """
zstats AS (SELECT sensor_id, median(flow) AS median FROM master GROUP BY sensor_id),
zmad AS (SELECT m.sensor_id, median(abs(m.flow - z.median)) AS mad FROM master m JOIN zstats z USING (sensor_id)
         GROUP BY m.sensor_id),
zscore AS (
    SELECT m.sensor_id, m.ts, z.median, d.mad,
           abs(m.flow - z.median) / CASE WHEN d.mad = 0 THEN 1.0 ELSE 1.4826 * d.mad END AS score
    FROM master m JOIN zstats z USING (sensor_id) JOIN zmad d USING (sensor_id)
)"""

ZSCORE_SQL = MASTER_WITH + "," + ZSCORE_CTE.strip() + "\nSELECT * FROM zscore"


def contamination_alerts(spark: SparkSession, data_dir: str,
                         contamination: float = settings.CONTAMINATION) -> DataFrame:
    """Week-change score alerted above the 1 - contamination quantile of scored rows, gated."""
    scored = detectors.week_change_scores(tables.master_table(spark, data_dir))
    out = detectors.contamination_alerts(scored, contamination)
    return out.select("sensor_id", "ts", "score", "is_scored", "threshold", "alert")


CONTAMINATION_CTE = """
b2 AS (
    SELECT sensor_id, ts, accuracy, flow IS NOT NULL AND lag_168h IS NOT NULL AS is_scored,
           CASE WHEN flow IS NOT NULL AND lag_168h IS NOT NULL THEN abs(flow - lag_168h) ELSE 0.0 END AS score
    FROM master),
b2_thr AS (SELECT quantile_cont(score, 0.98) AS threshold FROM b2 WHERE is_scored),
b2_alerts AS (
    SELECT sensor_id, ts, score, is_scored, threshold,
           coalesce(is_scored AND score > threshold AND coalesce(accuracy >= 80, false), false) AS alert
    FROM b2, b2_thr)"""

CONTAMINATION_SQL = MASTER_WITH + "," + CONTAMINATION_CTE.strip() + "\nSELECT * FROM b2_alerts"


def residual_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the rolling-mean forecast scored by each sensor's training spread."""
    master = tables.master_table(spark, data_dir).withColumn("prediction", F.col("rolling_mean_24h"))
    out = detectors.residual_scores(master)
    return out.select("sensor_id", "ts", "prediction", "residual", "sigma", "score", "alert")


RESIDUAL_CTE = """
r AS (
    SELECT sensor_id, ts, accuracy, flow IS NOT NULL AND rolling_mean_24h IS NOT NULL AS complete,
           CASE WHEN flow IS NOT NULL AND rolling_mean_24h IS NOT NULL THEN rolling_mean_24h END AS prediction,
           CASE WHEN flow IS NOT NULL AND rolling_mean_24h IS NOT NULL THEN flow - rolling_mean_24h END AS residual
    FROM master),
r_sensor AS (
    SELECT sensor_id,
           stddev_samp(residual) FILTER (WHERE complete AND ts < TIMESTAMP '2025-10-01 00:00:00') AS sigma,
           count(*) AS n_rows
    FROM r GROUP BY sensor_id),
r_expanded AS (SELECT sigma FROM r_sensor, range(n_rows) WHERE sigma IS NOT NULL),
r_fallback AS (SELECT quantile_cont(sigma, 0.5) AS fallback FROM r_expanded),
r_sigma AS (
    SELECT sensor_id, CASE WHEN sigma IS NULL OR sigma = 0 THEN fallback ELSE sigma END AS sigma
    FROM r_sensor, r_fallback),
b3_scores AS (
    SELECT r.sensor_id, r.ts, r.prediction, r.residual, s.sigma,
           CASE WHEN NOT r.complete THEN 0.0
                WHEN s.sigma = 0 THEN CASE WHEN r.residual = 0 THEN 0.0 ELSE 'inf'::DOUBLE END
                ELSE abs(r.residual) / s.sigma END AS score,
           r.accuracy
    FROM r LEFT JOIN r_sigma s USING (sensor_id)),
b3_alerts AS (
    SELECT sensor_id, ts, prediction, residual, sigma, score,
           coalesce(score > 3.5 AND coalesce(accuracy >= 80, false), false) AS alert
    FROM b3_scores)"""

RESIDUAL_SQL = MASTER_WITH + "," + RESIDUAL_CTE.strip() + "\nSELECT * FROM b3_alerts"


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the rolling-mean forecast on the model training rows."""
    from flowwatch.operators.features import training_rows

    rows = training_rows(tables.master_table(spark, data_dir))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.avg(F.abs(F.col("flow") - F.col("rolling_mean_24h"))).alias("mae"))


FORECAST_MAE_SQL = MASTER_WITH + """
SELECT count(*) AS n_rows, avg(abs(flow - rolling_mean_24h)) AS mae FROM master
WHERE ts < TIMESTAMP '2025-10-01 00:00:00' AND is_reliable AND flow IS NOT NULL AND hour IS NOT NULL
  AND dow IS NOT NULL AND month IS NOT NULL AND is_weekend IS NOT NULL AND lag_1h IS NOT NULL
  AND lag_24h IS NOT NULL AND lag_168h IS NOT NULL AND rolling_mean_24h IS NOT NULL
  AND rolling_std_24h IS NOT NULL AND temperature_2m IS NOT NULL AND precipitation IS NOT NULL
  AND wind_speed_10m IS NOT NULL"""


def statistical_detectors(master: DataFrame) -> DataFrame:
    """Scores and alerts of the three statistical detectors for every master row, added one after the other."""
    def named(df: DataFrame, name: str) -> DataFrame:
        kept = [c for c in df.columns if c in master.columns or c.startswith(("score_", "alert_"))]
        return df.select(*kept, F.col("score").alias(f"score_{name}"), F.coalesce("alert", F.lit(False)).alias(f"alert_{name}"))

    z = detectors.robust_zscore(master).withColumn(
        "alert", detectors.gate(F.col("score") > F.lit(settings.SEASONAL_CUT), F.col("accuracy")))
    changes = detectors.contamination_alerts(detectors.week_change_scores(named(z, "b1")))
    residuals = detectors.residual_scores(named(changes, "b2").withColumn("prediction", F.col("rolling_mean_24h")))
    return named(residuals, "b3").select(*KEY, *[f"{kind}_{name}" for kind in ("score", "alert") for name in ensemble.DETECTORS])


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three detectors' scores and alerts in one row per sensor-hour."""
    return statistical_detectors(tables.master_table(spark, data_dir))


ALIGN_CTE = ZSCORE_CTE + "," + CONTAMINATION_CTE + "," + RESIDUAL_CTE + """,
aligned AS (
    SELECT coalesce(z.sensor_id, b.sensor_id, c.sensor_id) AS sensor_id, coalesce(z.ts, b.ts, c.ts) AS ts,
           z.score AS score_b1, b.score AS score_b2, c.score AS score_b3,
           coalesce(z.score > 3.5 AND coalesce(m.accuracy >= 80, false), false) AS alert_b1,
           coalesce(b.alert, false) AS alert_b2, coalesce(c.alert, false) AS alert_b3
    FROM zscore z JOIN master m USING (sensor_id, ts)
    FULL OUTER JOIN b2_alerts b ON b.sensor_id = z.sensor_id AND b.ts = z.ts
    FULL OUTER JOIN b3_alerts c ON c.sensor_id = coalesce(z.sensor_id, b.sensor_id) AND c.ts = coalesce(z.ts, b.ts))"""

ALIGN_WITH = MASTER_WITH + "," + ALIGN_CTE.strip() + "\n"
ALIGN_SQL = ALIGN_WITH + "SELECT * FROM aligned"


ENSEMBLE_COLUMNS = ["sensor_id", "ts", "score_b1", "score_b2", "score_b3", "score_b1_norm", "score_b2_norm",
                    "score_b3_norm", "score_ensemble"]


def stand_in_ensemble(master: DataFrame) -> DataFrame:
    """Master rows with the three statistical scores and the ensemble score.

    The ensemble reads the scores four times (three rank tables and the
    rows), so a reliable checkpoint in the shared checkpoint folder keeps
    the windowed medians of the robust z-score from being computed again.
    """
    return ensemble.ensemble_scores(detectors.statistical_scores(master).checkpoint())


def ensemble_table(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The ensemble over the master, stored so that later jobs reread it."""
    master = tables.master_table(spark, data_dir)
    path = work_dir(spark, "ensemble", store.input_signature(master))
    return store.materialize(
        spark, path, lambda: stand_in_ensemble(master).select(*ENSEMBLE_COLUMNS, "accuracy"), force=force)


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three detector scores, their whole-table rank normalisation and the row-wise maximum."""
    return ensemble_table(spark, data_dir).select(*ENSEMBLE_COLUMNS)


ENSEMBLE_CTE = """
stand_in AS (
    SELECT m.sensor_id, m.ts,
           coalesce(round(z.score, 6), 0.0) AS score_b1,
           coalesce(round(abs(m.flow - m.lag_168h), 6), 0.0) AS score_b2,
           coalesce(round(abs(m.flow - m.rolling_mean_24h), 6), 0.0) AS score_b3
    FROM master m JOIN zscore z USING (sensor_id, ts)),
ens AS (
    SELECT *, greatest(score_b1_norm, score_b2_norm, score_b3_norm) AS score_ensemble FROM (
        SELECT *,
            (rank() OVER (ORDER BY score_b1) - 1 + (count(*) OVER (PARTITION BY score_b1) + 1) / 2.0)
                / count(*) OVER () AS score_b1_norm,
            (rank() OVER (ORDER BY score_b2) - 1 + (count(*) OVER (PARTITION BY score_b2) + 1) / 2.0)
                / count(*) OVER () AS score_b2_norm,
            (rank() OVER (ORDER BY score_b3) - 1 + (count(*) OVER (PARTITION BY score_b3) + 1) / 2.0)
                / count(*) OVER () AS score_b3_norm
        FROM stand_in))"""

ENSEMBLE_WITH = MASTER_WITH + "," + ZSCORE_CTE.strip() + "," + ENSEMBLE_CTE.strip() + "\n"
ENSEMBLE_SQL = ENSEMBLE_WITH + "SELECT * FROM ens"


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week-change score mapped to its average rank over the row count."""
    scores = ensemble_table(spark, data_dir).select("sensor_id", "ts", F.col("score_b2").alias("score"))
    return ensemble.rank_normalize(scores, "score", "score_norm")


RANK_NORMALIZE_SQL = ENSEMBLE_WITH + "SELECT sensor_id, ts, score_b2 AS score, score_b2_norm AS score_norm FROM ens"


def percentile_alerts(spark: SparkSession, data_dir: str, percentile: float = 99.0) -> DataFrame:
    """Ungated alerts above a percentile of the ensemble score over all rows."""
    ens = ensemble_table(spark, data_dir).select("sensor_id", "ts", "score_ensemble")
    return ensemble.percentile_alerts(ens, percentile)


PERCENTILE_ALERTS_CTE = """
pct AS (
    SELECT sensor_id, ts, score_ensemble, t.threshold, coalesce(score_ensemble > t.threshold, false) AS alert
    FROM ens, (SELECT quantile_cont(score_ensemble, 0.99) AS threshold FROM ens) t)"""

PERCENTILE_ALERTS_SQL = ENSEMBLE_WITH.rstrip() + "," + PERCENTILE_ALERTS_CTE.strip() + "\nSELECT * FROM pct"


def calibrated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble rows joined to the master with the delivered, gated alert."""
    return ensemble.calibrated_alerts(ensemble_table(spark, data_dir))


def calibrated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered rule: P99 of training ensemble scores, alerts on reliable hours only."""
    return calibrated_table(spark, data_dir).select("sensor_id", "ts", "score_ensemble", "threshold",
                                                    "accuracy", "alert")


CALIBRATED_CTE = """
cal AS (
    SELECT e.sensor_id, e.ts, e.score_ensemble, t.threshold, m.accuracy,
           coalesce(e.score_ensemble > t.threshold AND coalesce(m.accuracy >= 80, false), false) AS alert
    FROM ens e JOIN master m USING (sensor_id, ts),
         (SELECT quantile_cont(score_ensemble, 0.99) AS threshold FROM ens
          WHERE ts < TIMESTAMP '2025-10-01 00:00:00') t)"""

CALIBRATED_WITH = ENSEMBLE_WITH.rstrip() + "," + CALIBRATED_CTE.strip() + "\n"
CALIBRATED_SQL = CALIBRATED_WITH + "SELECT * FROM cal"


def gate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile alerts with the accuracy gate applied, score kept."""
    pct = percentile_alerts(spark, data_dir)
    master = tables.master_table(spark, data_dir).select("sensor_id", "ts", "accuracy")
    gated = ensemble.gate_alerts(pct.join(master, KEY))
    return gated.select("sensor_id", "ts", "score_ensemble", "accuracy", "raw_alert", "gated_alert")


GATE_SQL = ENSEMBLE_WITH.rstrip() + "," + PERCENTILE_ALERTS_CTE.strip() + """
SELECT p.sensor_id, p.ts, p.score_ensemble, m.accuracy, p.alert AS raw_alert,
       p.alert AND coalesce(m.accuracy >= 80, false) AS gated_alert
FROM pct p JOIN master m USING (sensor_id, ts)"""


def alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and rate per detector and the ensemble, overall and per period."""
    aligned = align_scores(spark, data_dir)
    calibrated = calibrated_alerts(spark, data_dir).select("ts", F.col("alert").alias("alert_ensemble"))

    def rates(df: DataFrame, names: list[str]) -> DataFrame:
        train = is_train(F.col("ts"))
        aggs = []
        for n in names:
            flag = F.col(f"alert_{n}")
            for split, cond in (("all", F.lit(True)), ("train", train), ("test", ~train)):
                aggs += [F.count_if(cond).alias(f"{n}|{split}|rows"), F.count_if(cond & flag).alias(f"{n}|{split}|alerts")]
        row = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(n).alias("detector"), F.lit(s).alias("split"),
                     F.col(f"`{n}|{s}|rows`").alias("n_rows"), F.col(f"`{n}|{s}|alerts`").alias("n_alerts"))
            for n in names for s in ("all", "train", "test")])
        return row.select(F.inline(entries))

    out = rates(aligned, ["b1", "b2", "b3"]).unionByName(rates(calibrated, ["ensemble"]))
    return out.withColumn("alert_rate", F.coalesce(F.try_divide(F.col("n_alerts"), F.col("n_rows")),
                                                   F.lit(0.0)).cast("double"))


def _rates_sql(table: str, name: str, flag: str) -> str:
    parts = []
    for split, cond in (("all", "true"), ("train", "ts < TIMESTAMP '2025-10-01 00:00:00'"),
                        ("test", "ts >= TIMESTAMP '2025-10-01 00:00:00'")):
        parts.append(f"SELECT '{name}' AS detector, '{split}' AS split, count_if({cond}) AS n_rows, "
                     f"count_if(({cond}) AND {flag}) AS n_alerts FROM {table}")
    return " UNION ALL ".join(parts)


ALERT_RATES_SQL = (
    ALIGN_WITH.rstrip() + "," + ENSEMBLE_CTE.strip() + "," + CALIBRATED_CTE.strip() + "\n"
    + "SELECT *, coalesce(n_alerts / nullif(n_rows, 0), 0) AS alert_rate FROM ("
    + " UNION ALL ".join([_rates_sql("aligned", "b1", "alert_b1"), _rates_sql("aligned", "b2", "alert_b2"),
                          _rates_sql("aligned", "b3", "alert_b3"), _rates_sql("cal", "ensemble", "alert")])
    + ")")


REPORT_COLUMNS = ["sensor_id", "ts", "street", "direction", "flow", "score_ensemble", "score_b1_norm",
                  "score_b2_norm", "score_b3_norm", "day_type", "hour", "temperature_2m", "precipitation",
                  "accuracy"]


def alert_report_frame(calibrated: DataFrame, ens: DataFrame, master: DataFrame) -> DataFrame:
    """Delivered alerts with their context, by time, then score descending, then sensor."""
    alerts = calibrated.where(F.col("alert")).select(*KEY)
    context = master.select("sensor_id", "ts", "street", "direction", "flow", "day_type", "hour",
                            "temperature_2m", "precipitation", "accuracy")
    scores = ens.select("sensor_id", "ts", "score_ensemble", "score_b1_norm", "score_b2_norm", "score_b3_norm")
    report = alerts.join(context, KEY).join(scores, KEY).select(*REPORT_COLUMNS)
    return report.orderBy(F.asc("ts"), F.desc("score_ensemble"), F.asc("sensor_id"))


def export_once(spark: SparkSession, df: DataFrame, name: str, signature: str,
                json_columns: tuple[str, ...] = ()) -> str:
    """Writes ``df`` as CSV with a header once per input and code version; returns the folder."""
    folder = work_dir(spark, "exports", name, signature)
    done = f"{folder}/_done"
    if store.latest_build(spark, done) is None:
        store.export_csv(df, f"{folder}/csv-{store.uuid.uuid4().hex[:8]}", json_columns)
        store.write_build(spark, spark.createDataFrame([(name,)], "name string"), done)
    return folder


def alert_report(spark: SparkSession, data_dir: str, export: bool = True) -> DataFrame:
    """The main deliverable: every delivered alert with its context.

    The report is stored as a table and, with ``export``, also written as
    CSV with a header.
    """
    master = tables.master_table(spark, data_dir)
    report = alert_report_frame(calibrated_table(spark, data_dir), ensemble_table(spark, data_dir), master)
    signature = store.input_signature(master)
    stored = store.materialize(spark, work_dir(spark, "alert_report", signature), lambda: report)
    ordered = stored.orderBy(F.asc("ts"), F.desc("score_ensemble"), F.asc("sensor_id"))
    if export:
        export_once(spark, ordered, "alert_report", signature)
    return ordered


ALERT_REPORT_SQL = CALIBRATED_WITH + """
SELECT c.sensor_id, c.ts, m.street, m.direction, m.flow, e.score_ensemble, e.score_b1_norm, e.score_b2_norm,
       e.score_b3_norm, m.day_type, m.hour, m.temperature_2m, m.precipitation, m.accuracy
FROM cal c JOIN master m USING (sensor_id, ts) JOIN ens e USING (sensor_id, ts)
WHERE c.alert ORDER BY c.ts, e.score_ensemble DESC, c.sensor_id"""


def test_alerts(calibrated: DataFrame) -> DataFrame:
    return calibrated.where(F.col("alert") & ~is_train(F.col("ts")))


def alert_episodes(spark: SparkSession, data_dir: str, export: bool = True) -> DataFrame:
    """Test-period alerts grouped per sensor into episodes split at gaps over three hours.

    With ``export`` the episodes are also written as CSV with a header.
    """
    found = episodes.alert_episodes(test_alerts(calibrated_table(spark, data_dir)))
    if export:
        signature = store.input_signature(tables.master_table(spark, data_dir))
        export_once(spark, found.orderBy("sensor_id", "start_ts"), "alert_episodes", signature)
    return found


EPISODES_CTE = """
ep_alerts AS (
    SELECT sensor_id, ts, score_ensemble,
           CASE WHEN lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) IS NULL
                  OR ts > lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) + INTERVAL 3 HOUR THEN 1 ELSE 0 END AS new
    FROM cal WHERE alert AND ts >= TIMESTAMP '2025-10-01 00:00:00'),
ep_numbered AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep
                FROM ep_alerts),
episodes AS (
    SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours, max(score_ensemble) AS score_max
    FROM ep_numbered GROUP BY sensor_id, ep)"""

EPISODES_SQL = CALIBRATED_WITH.rstrip() + "," + EPISODES_CTE.strip() + "\nSELECT * FROM episodes"


def longest_episodes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n test-period episodes with the most alert hours."""
    return episodes.longest_episodes(alert_episodes(spark, data_dir, export=False), n)


LONGEST_EPISODES_SQL = EPISODES_SQL + " ORDER BY n_hours DESC, start_ts, sensor_id LIMIT 10"


def match_events(spark: SparkSession, data_dir: str, export: bool = True) -> DataFrame:
    """Delivered alerts matched to known events within six hours, one row per event.

    With ``export`` the matches are also written as CSV, sensor lists as JSON text.
    """
    events = tables.raw(spark, data_dir, "road_events")
    catalog = clean_event_catalog(events)
    alerts = calibrated_table(spark, data_dir).where(F.col("alert")).select(*KEY)
    found = matching.match_events(catalog, alerts)
    if export:
        signature = store.input_signature(tables.master_table(spark, data_dir), events)
        export_once(spark, found.orderBy("event_id"), "match_events", signature, json_columns=("sensors",))
    return found


MATCH_CTE = """
ev_pairs AS (
    SELECT e.event_id, c.sensor_id
    FROM event_catalog e JOIN cal c
      ON c.alert AND c.ts >= e.start_ts - INTERVAL 6 HOUR AND c.ts <= e.end_ts + INTERVAL 6 HOUR
     AND (e.sensors IS NULL OR list_contains(e.sensors, c.sensor_id))),
ev_counts AS (SELECT event_id, count(*) AS n, list_sort(list_distinct(list(sensor_id))) AS s
              FROM ev_pairs GROUP BY event_id),
matches AS (
    SELECT e.event_id, e.name, CAST(e.start_ts AS DATE) AS day, e.expected_impact,
           coalesce(n, 0) AS n_alerts, coalesce(n, 0) > 0 AS hit, coalesce(s, []) AS sensors
    FROM event_catalog e LEFT JOIN ev_counts USING (event_id))"""

MATCH_SQL = CALIBRATED_WITH.rstrip() + "," + EVENT_CATALOG_CTE.strip() + "," + MATCH_CTE.strip() + \
    "\nSELECT * FROM matches"


def event_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known events, events hit by alerts, and their ratio."""
    return matching.event_hit_rate(match_events(spark, data_dir, export=False))


HIT_RATE_SQL = CALIBRATED_WITH.rstrip() + "," + EVENT_CATALOG_CTE.strip() + "," + MATCH_CTE.strip() + """
SELECT count(*) AS n_events, count_if(hit) AS n_hit, coalesce(count_if(hit) / nullif(count(*), 0), 0) AS hit_rate
FROM matches"""


def alert_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the P99 and P95 ungated alert sets."""
    ens = ensemble_table(spark, data_dir).select("sensor_id", "ts", "score_ensemble")
    a = ensemble.percentile_alerts(ens, 99.0).where(F.col("alert")).select(*KEY)
    b = ensemble.percentile_alerts(ens, 95.0).where(F.col("alert")).select(*KEY)
    return setops.alert_jaccard(a, b)


JACCARD_SQL = ENSEMBLE_WITH + """,
t AS (SELECT quantile_cont(score_ensemble, 0.99) AS ta, quantile_cont(score_ensemble, 0.95) AS tb FROM ens),
f AS (SELECT score_ensemble > ta AS a, score_ensemble > tb AS b FROM ens, t)
SELECT count_if(a) AS n_a, count_if(b) AS n_b, count_if(a AND b) AS n_both, count_if(a OR b) AS n_any,
       CASE WHEN count_if(a OR b) = 0 THEN 1.0 ELSE count_if(a AND b) / count_if(a OR b) END AS jaccard
FROM f"""


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Jaccard agreement of the three detectors' alert flags."""
    return setops.detector_agreement(align_scores(spark, data_dir))


AGREEMENT_SQL = ALIGN_WITH + " UNION ALL ".join(
    f"""SELECT '{a}' AS detector_a, '{b}' AS detector_b, count_if(alert_{a} AND alert_{b}) AS n_both,
       count_if(alert_{a} OR alert_{b}) AS n_any,
       CASE WHEN count_if(alert_{a} OR alert_{b}) = 0 THEN 1.0
            ELSE count_if(alert_{a} AND alert_{b}) / count_if(alert_{a} OR alert_{b}) END AS jaccard
       FROM aligned""" for a, b in (("b1", "b2"), ("b1", "b3"), ("b2", "b3")))


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the seven exclusive regions of the detectors' alert sets."""
    return setops.detector_overlap(align_scores(spark, data_dir))


def _region_sql(region: tuple[str, ...]) -> str:
    cond = " AND ".join(f"alert_{d}" if d in region else f"NOT alert_{d}" for d in ("b1", "b2", "b3"))
    return f"SELECT '{'_'.join(region)}' AS region, count_if({cond}) AS n_rows FROM aligned"


OVERLAP_SQL = ALIGN_WITH + " UNION ALL ".join(_region_sql(r) for r in (
    ("b1",), ("b2",), ("b3",), ("b1", "b2"), ("b1", "b3"), ("b2", "b3"), ("b1", "b2", "b3")))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold, count and rate of ungated alerts at the sweep percentiles."""
    return setops.threshold_sweep(ensemble_table(spark, data_dir).select("sensor_id", "ts", "score_ensemble"))


SWEEP_SQL = ENSEMBLE_WITH + " UNION ALL ".join(
    f"""SELECT {p} AS percentile, t AS threshold, count_if(score_ensemble > t) AS n_alerts,
       coalesce(count_if(score_ensemble > t) / nullif(count(*), 0), 0) AS alert_rate
       FROM ens, (SELECT quantile_cont(score_ensemble, {p / 100}) AS t FROM ens) GROUP BY t"""
    for p in settings.SWEEP_PERCENTILES)


def stability_matrix(spark: SparkSession, data_dir: str, export: bool = True) -> DataFrame:
    """Jaccard between the alert sets of every pair of sweep percentiles.

    With ``export`` the matrix is also written as CSV, one row per percentile_a.
    """
    ens = ensemble_table(spark, data_dir).select("sensor_id", "ts", "score_ensemble")
    matrix = setops.stability_matrix(ens)
    if export:
        signature = store.input_signature(tables.master_table(spark, data_dir))
        export_once(spark, setops.stability_wide(matrix), "stability_matrix", signature)
    return matrix


STABILITY_SQL = ENSEMBLE_WITH + """,
th AS (""" + " UNION ALL ".join(
    f"SELECT {p} AS p, quantile_cont(score_ensemble, {p / 100}) AS t FROM ens" for p in settings.SWEEP_PERCENTILES
) + """)
SELECT a.p AS percentile_a, b.p AS percentile_b,
       CASE WHEN count_if(score_ensemble > a.t OR score_ensemble > b.t) = 0 THEN 1.0
            ELSE count_if(score_ensemble > a.t AND score_ensemble > b.t)
                 / count_if(score_ensemble > a.t OR score_ensemble > b.t) END AS jaccard
FROM ens, th a, th b GROUP BY a.p, b.p"""


def sensor_timeline(spark: SparkSession, data_dir: str, sensors: DataFrame | None = None,
                    start: str = "2025-10-01 00:00:00", end: str = "2025-10-15 00:00:00") -> DataFrame:
    """Observed flow, forecast, score and alert for chosen sensors over [start, end).

    By default the three busiest sensors are shown.
    """
    from flowwatch.operators.profiles import top_by_mean

    master = tables.master_table(spark, data_dir)
    if sensors is None:
        sensors = top_by_mean(master, 3).select("sensor_id")
    window = (F.col("ts") >= F.to_timestamp_ntz(F.lit(start))) & (F.col("ts") < F.to_timestamp_ntz(F.lit(end)))
    # The caller's sensor table has no size bound, so adaptive execution picks
    # the join after measuring it; the default three sensors become a broadcast.
    rows = master.where(window).join(sensors.select("sensor_id"), "sensor_id", "left_semi")
    cal = calibrated_table(spark, data_dir).where(window).select("sensor_id", "ts", "score_ensemble", "alert")
    return rows.select("sensor_id", "ts", "flow", F.col("rolling_mean_24h").alias("prediction")) \
        .join(cal, KEY, "left").orderBy("sensor_id", "ts")


TIMELINE_SQL = CALIBRATED_WITH + """
SELECT m.sensor_id, m.ts, m.flow, m.rolling_mean_24h AS prediction, c.score_ensemble, c.alert
FROM master m LEFT JOIN cal c USING (sensor_id, ts)
WHERE m.sensor_id IN (SELECT sensor_id FROM master WHERE flow IS NOT NULL GROUP BY sensor_id
                      ORDER BY avg(flow) DESC, sensor_id LIMIT 3)
  AND m.ts >= TIMESTAMP '2025-10-01 00:00:00' AND m.ts < TIMESTAMP '2025-10-15 00:00:00'
ORDER BY m.sensor_id, m.ts"""
