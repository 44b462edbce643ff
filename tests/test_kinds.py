"""Kinds of anomalies on injected segments that the model hasn't seen."""

import os

import pytest
from pyspark.sql import functions as F

from flowwatch.plans import alerting, kinds, tables


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_most_unseen_anomalies_get_their_kind(spark, small):
    examples = kinds.injected_shapes(tables.master_table(spark, small)).checkpoint()
    model = kinds.learned_kinds(examples.where("NOT kept_out"))
    table = {(r.kind, r.named): r.n for r in kinds.confusion(examples.where("kept_out"), model).collect()}
    assert {kind for kind, _ in table} == set(kinds.KINDS)
    assert sum(n for (true, given), n in table.items() if true == given) > 0.8 * sum(table.values())


def test_every_episode_has_one_row(spark, small):
    found = kinds.anomaly_kinds(spark, small)
    rows = found.collect()
    assert len(rows) == alerting.alert_episodes(spark, small, export=False).count()
    for row in rows:
        chances = row[5:]
        assert row.kind is None and chances == (None,) * 4 or sum(chances) == pytest.approx(1) and (
            row.kind == kinds.KINDS[chances.index(max(chances))])


def test_hours_without_a_known_flow_have_no_shape(spark):
    rows = spark.createDataFrame([(1, 3.0, None), (1, None, 2.0), (2, 0.0, 3.0), (2, 0.0, None)], "sensor_id int, flow double, expected double")
    (row,) = kinds.shapes(rows, "sensor_id").withColumn("change", F.round("change", 6)).collect()
    assert (row.sensor_id, row.n, row.change, row.empty) == (2, 1.0, -1.386294, 1.0)
