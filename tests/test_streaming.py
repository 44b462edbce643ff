"""Sensor-day merges and the streaming job: latest versions, restarts and replays."""

import datetime as dt

from pyspark.sql import functions as F

from flowwatch.streaming import sensor_days
from tests.compare import assert_same_result


def test_upsert_matches_reference(spark, sf_dir, duck):
    out = sensor_days.upsert_sensor_days(spark, sf_dir)
    cols = ["data", "chiave", "id_uni", "loaded_at", "nome_via", "h08"]
    assert_same_result(out.select(*cols), duck.sql(sensor_days.LATEST_SENSOR_DAYS_SQL), ["data", "chiave"], cols)
    # A second run resumes after the last merged batch and changes nothing.
    again = sensor_days.upsert_sensor_days(spark, sf_dir)
    assert again.count() == out.count()


def test_stream_matches_reference(spark, sf_dir, duck):
    out = sensor_days.stream_sensor_day_latest(spark, sf_dir)
    assert_same_result(out, duck.sql(sensor_days.SENSOR_DAY_TOTALS_SQL), ["data", "chiave"])


def test_batches_restart_and_replay(spark, tmp_path):
    schema = "data string, chiave long, loaded_at timestamp_ntz, h00 string"
    t = dt.datetime(2024, 1, 2)
    first = spark.createDataFrame([("2024-01-01", 1, t, "5"), ("2024-01-01", 2, t, "7"),
                                   ("2024-01-01", 2, t, "7")], schema)
    late = spark.createDataFrame([("2024-01-01", 1, t + dt.timedelta(days=20), "6"),
                                  ("2024-01-02", 1, t + dt.timedelta(days=20), "9")], schema)
    path = str(tmp_path / "days")
    assert sensor_days.merge_sensor_days(spark, first, path, 1)
    assert sensor_days.merge_sensor_days(spark, late, path, 2)
    # Replaying a committed batch is skipped and changes nothing.
    assert not sensor_days.merge_sensor_days(spark, first, path, 1)
    rows = {(r.data, r.chiave): r.h00 for r in
            sensor_days.read_sensor_days(spark, path, first.schema).collect()}
    assert rows == {("2024-01-01", 1): "6", ("2024-01-01", 2): "7", ("2024-01-02", 1): "9"}
    assert spark.read.parquet(path).where(F.col("data") == "2024-01-01").count() == 2


def test_late_rows_of_a_merged_quarter_are_merged(spark, tmp_path):
    schema = "data string, chiave long, loaded_at timestamp_ntz, h00 string"
    day = dt.datetime(2024, 1, 2)
    first = [("2024-01-01", 1, day, "5")]
    later = [("2024-01-01", 1, day + dt.timedelta(days=9), "6"), ("2024-01-03", 1, day + dt.timedelta(days=9), "8")]
    path, batch = str(tmp_path / "days"), sensor_days.landing_batch(F.col("loaded_at"))
    sensor_days.merge_landed(spark, spark.createDataFrame(first, schema), path, batch)
    out = sensor_days.merge_landed(spark, spark.createDataFrame(first + later, schema), path, batch)
    assert {(r.data, r.h00) for r in out.collect()} == {("2024-01-01", "6"), ("2024-01-03", "8")}


def test_stream_reads_a_table_of_part_files_and_goes_on_with_new_ones(spark, tmp_path, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/loop_counts.parquet").limit(40)
    table = str(tmp_path / "loop_counts.parquet")
    rows.where("chiave % 2 = 0").repartition(3).write.parquet(table)
    even = sensor_days.stream_sensor_day_latest(spark, str(tmp_path)).count()
    rows.where("chiave % 2 = 1").write.mode("append").parquet(table)
    both = sensor_days.stream_sensor_day_latest(spark, str(tmp_path)).count()
    assert both == rows.select("data", "chiave").distinct().count() and even <= both


def test_the_first_batch_is_written_once(spark, tmp_path):
    schema = "data string, chiave long, loaded_at timestamp_ntz, h00 string"
    day = dt.datetime(2024, 1, 2)
    batch = spark.createDataFrame([("2024-01-01", 1, day, "5"), ("2024-01-01", 1, day + dt.timedelta(days=1), "6")], schema)
    path = tmp_path / "days"
    sensor_days.merge_sensor_days(spark, batch, str(path), 1)
    assert not (path / sensor_days.MERGES).exists()
    assert [r.h00 for r in sensor_days.read_sensor_days(spark, str(path), batch.schema).collect()] == ["6"]
