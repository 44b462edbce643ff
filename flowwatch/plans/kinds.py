"""Naming what happened in an alert episode: a spike, a drop, a standstill or a lasting shift.

A model learns the four kinds from anomalies injected into training hours. It
sees an episode's number of hours, its change of traffic against the usual
flow, how even that change is, and how many hours had no traffic at all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators import injection
from flowwatch.operators.features import is_train
from flowwatch.plans import alerting, tables
from flowwatch.plans.reports import episode_hours, with_expected_flow
from flowwatch.session import work_dir
from flowwatch.sources import store

KINDS = tuple(injection.KINDS)
MEASURES = ("n", "change", "lowest", "highest", "empty")
#: Segments injected to learn the kinds; every fourth is kept out to test them.
SEGMENTS = 2_000


def shapes(hours: DataFrame, *key: str) -> DataFrame:
    """The measures of each episode over its hours that have both ``flow`` and ``expected``."""
    ratio = F.log((F.col("flow") + 1) / (F.col("expected") + 1))
    known = hours.where("flow IS NOT NULL AND expected IS NOT NULL")
    # A few exports report less than no traffic.
    return known.withColumns({name: F.greatest(name, F.lit(0.0)) for name in ("flow", "expected")}).groupBy(*key).agg(
        F.count("*").cast("double").alias("n"), F.log((F.sum("flow") + 1) / (F.sum("expected") + 1)).alias("change"),
        F.min(ratio).alias("lowest"), F.max(ratio).alias("highest"), F.avg((F.col("flow") == 0).cast("double")).alias("empty"))


def injected_shapes(master: DataFrame, n: int = SEGMENTS, seed: int = settings.SEED,
                    test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """Shapes of anomalies injected into training hours, with their ``kind``; ``kept_out`` marks those for testing."""
    train = with_expected_flow(master, test_start).where(is_train(F.col("ts"), test_start))
    segments = injection.sample_segments(train, n=n, seed=seed, window_start=_dt.datetime.min.replace(year=1900)).checkpoint()
    changed = injection.inject_anomalies(train, injection.expand_truth(segments)).where("kind IS NOT NULL").select(
        "sensor_id", "ts", F.col("flow_injected").alias("flow"), "expected")
    hours = segments.select("sensor_id", "start_ts", "kind", F.explode(F.sequence(F.lit(0), F.col("duration_hours") - 1)).alias("i"))
    hours = hours.withColumn("ts", F.col("start_ts") + F.make_dt_interval(hours=F.col("i"))).join(changed, ["sensor_id", "ts"])
    kept_out = F.pmod(F.xxhash64(F.lit("kept out"), "sensor_id", "start_ts"), F.lit(4)) == 0
    return shapes(hours, "sensor_id", "start_ts", "kind").withColumn("kept_out", kept_out)


def learned_kinds(examples: DataFrame, seed: int = settings.SEED) -> PipelineModel:
    """The model over ``examples``: shapes with their ``kind``."""
    label = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double") - 1
    stages = [VectorAssembler(inputCols=list(MEASURES), outputCol="measures"),
              RandomForestClassifier(featuresCol="measures", labelCol="label", numTrees=60, maxDepth=7, minInstancesPerNode=3, seed=seed)]
    return Pipeline(stages=stages).fit(examples.withColumn("label", label).repartition(1, "kind").sortWithinPartitions("sensor_id", "start_ts"))


def named(found: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds p_<kind>, the probability of each kind, and ``named``, the likeliest one (the first on a tie)."""
    chances = model.transform(found).withColumn("p", vector_to_array("probability"))
    likeliest = F.element_at(F.array(*map(F.lit, KINDS)), F.array_position("p", F.array_max("p")).cast("int"))
    # A kind without any example has no place in the model's result.
    return chances.withColumns({"named": likeliest, **{
        f"p_{kind}": F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)) for i, kind in enumerate(KINDS)}}).select(
        *found.columns, "named", *[f"p_{kind}" for kind in KINDS])


def confusion(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """How many anomalies of each true kind got which kind."""
    return named(examples, model).groupBy("kind", "named").agg(F.count("*").alias("n")).orderBy("kind", "named")


def anomaly_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kind of each alert episode of the test period, with the probabilities of all kinds.

    Also written as CSV: true against given kinds for injected anomalies that the model hasn't seen.
    """
    master = tables.master_table(spark, data_dir)
    signature = store.input_signature(master)
    examples = store.materialize(spark, work_dir(spark, "injected_shapes", signature), lambda: injected_shapes(master))
    model = store.stored_model(spark, work_dir(spark, "anomaly_kinds", signature), lambda: learned_kinds(examples.where("NOT kept_out")))
    alerting.export_once(spark, confusion(examples.where("kept_out"), model), "anomaly_kinds_confusion", signature)
    alerts = alerting.test_alerts(alerting.calibrated_table(spark, data_dir))
    kinds = named(shapes(episode_hours(alerts, master), "sensor_id", "start_ts"), model).withColumnRenamed("named", "kind")
    return alerting.alert_episodes(spark, data_dir, export=False).join(kinds, ["sensor_id", "start_ts"], "left").select(
        "sensor_id", "start_ts", "end_ts", "n_hours", "kind", *[f"p_{kind}" for kind in KINDS])
