"""Stored tables follow their input."""

from flowwatch.sources import store


def test_file_written_over_in_place_changes_the_signature(spark, tmp_path):
    path = tmp_path / "counts.parquet"
    spark.range(5).toPandas().to_parquet(path)
    before = store.input_signature(spark.read.parquet(str(path)))
    assert store.input_signature(spark.read.parquet(str(path))) == before
    spark.range(5, 11).toPandas().to_parquet(path)
    assert store.input_signature(spark.read.parquet(str(path))) != before


def test_forced_rebuild_replaces_what_readers_see(spark, tmp_path):
    def rows(n, force=False):
        return store.materialize(spark, str(tmp_path / "table"), lambda: spark.range(n), force=force).count()

    assert [rows(3), rows(4), rows(4, force=True), rows(5)] == [3, 3, 4, 4]


def test_signature_follows_the_files_not_the_rows(spark, tmp_path):
    from flowwatch.sources.store import input_signature

    folder = str(tmp_path / "a table")
    spark.range(10).repartition(2).write.parquet(folder)
    one = input_signature(spark.read.parquet(folder))
    assert one == input_signature(spark.read.parquet(folder).where("id > 3"))
    spark.range(1).write.mode("append").parquet(folder)
    assert one != input_signature(spark.read.parquet(folder))


def test_jobs_get_more_tasks_for_more_input(spark, tmp_path, monkeypatch):
    spark.range(10_000).repartition(4).write.parquet(str(tmp_path / "landed"))
    landed = spark.read.parquet(str(tmp_path / "landed"))
    names = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = [spark.conf.get(name) for name in names]
    monkeypatch.setattr(store, "SHUFFLED_BYTES", 500)
    with store.sized_tasks(landed):
        assert int(spark.conf.get(names[0])) > int(before[0])
        assert int(spark.conf.get(names[1])) == store.TASK_BYTES
        assert int(spark.conf.get(names[2])) == store.TASK_BYTES
    assert [spark.conf.get(name) for name in names] == before
    monkeypatch.setattr(store, "SHUFFLED_BYTES", 1 << 30)
    with store.sized_tasks(landed):
        assert spark.conf.get(names[0]) == before[0]


def test_stored_tables_are_compressed_well(spark, tmp_path):
    folder = store.write_build(spark, spark.range(5), str(tmp_path / "table"))
    assert all(file.endswith(".zstd.parquet") for file in spark.read.parquet(folder).inputFiles())
