"""Keeping the latest version of every sensor-day as rows keep landing.

The stored table is Parquet partitioned by day. Merging a batch reads only
the day partitions the batch touches (partition pruning on the join with
the batch's days), keeps the latest version of each sensor-day, stores the
result beside the data, compressed, and replaces just those partitions with
a dynamic partition overwrite. The first batch goes straight to its
partitions. Untouched days are never rewritten, so a merge costs what the
batch touches, and a late correction of an old day rewrites only that day.

A progress log beside the data records every committed batch with a digest
of its rows. A restarted run skips batches whose rows are all merged; rows
that land later in an old period change the digest, so the period is merged
again. Since a merge keeps the greatest version, replaying changes nothing. The streaming job runs the same merge in
``foreachBatch`` with the stream's own checkpoint, so a restarted stream
neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwatch.functions.cells import hour_column_map, parse_usual_count
from flowwatch.plans.common_sql import parse_number_sql
from flowwatch.session import work_dir
from flowwatch.sources.exports import COUNT_HOUR_PATTERN, latest_versions, read_table

# Led by the sensor, so that its repeated metadata lies together.
KEY = ["chiave", "data"]
PROGRESS = "_progress"
MERGES = "_merges"
OWNER_MARK = "_flowwatch_sensor_days"


def _digest(batch: DataFrame) -> str:
    """A digest of the rows of a batch, whatever their order."""
    rows = F.xxhash64(*batch.columns).cast("decimal(38,0)")
    count, total = batch.agg(F.count("*"), F.sum(rows)).first()
    return f"{count}:{total}"


def _committed(spark: SparkSession, table_path: str, batch_id: int, digest: str) -> bool:
    """Whether this batch was merged with exactly these rows."""
    try:
        log = spark.read.schema("batch long, digest string, committed timestamp_ntz").json(f"{table_path}/{PROGRESS}")
        return not log.where((F.col("batch") == batch_id) & (F.col("digest") == digest)).isEmpty()
    except AnalysisException:
        return False


def _check_owned(spark: SparkSession, table_path: str) -> bool:
    """True when the table exists and was created here; refuses foreign folders."""
    try:
        spark.read.text(f"{table_path}/{OWNER_MARK}").limit(1).collect()
        return True
    except AnalysisException:
        pass
    try:
        spark.read.text(table_path).limit(1).collect()
    except AnalysisException:
        return False
    raise ValueError(f"{table_path} exists but is not a sensor-day table written by this library")


def read_sensor_days(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The stored table with the landing schema and column order."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def merge_sensor_days(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: int) -> bool:
    """Merges one landed batch into the stored table; returns False if its rows were already merged."""
    digest = _digest(batch)
    if _committed(spark, table_path, int(batch_id), digest):
        return False
    schema = batch.schema
    if _check_owned(spark, table_path):
        touched = batch.select("data").distinct()
        stored = read_sensor_days(spark, table_path, schema).join(touched, "data", "left_semi")
        # The merge is complete in a folder of its own before the partitions that
        # it was read from are replaced. Columns take a fraction of the room of a checkpoint's rows.
        folder = f"{table_path}/{MERGES}/{uuid.uuid4().hex}"
        latest_versions(stored.unionByName(batch), KEY).write.parquet(folder)
        merged = spark.read.schema(schema).parquet(folder).repartition("data")
    else:
        spark.createDataFrame([("sensor-day table",)], "value string").coalesce(1).write.mode("errorifexists") \
            .text(f"{table_path}/{OWNER_MARK}")
        # Nothing stored is read, so the first batch goes straight to its
        # partitions. Rows that lie together by day need no second shuffle for their versions.
        merged = latest_versions(batch.repartition("data"), KEY)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("data").parquet(table_path)
    record = spark.createDataFrame([(int(batch_id), digest, _dt.datetime.now())],
                                   "batch long, digest string, committed timestamp_ntz")
    record.coalesce(1).write.mode("append").json(f"{table_path}/{PROGRESS}")
    return True


def landing_batch(loaded_at: Column, period: str = "quarter") -> Column:
    """A batch number that grows with the landing time: by month or by quarter."""
    if period == "month":
        return F.year(loaded_at) * 100 + F.month(loaded_at)
    return F.year(loaded_at) * 10 + F.quarter(loaded_at)


def merge_landed(spark: SparkSession, landing: DataFrame, table_path: str, batch: Column) -> DataFrame:
    """Merges a landing table batch by batch, in batch order, and returns the stored table.

    Only the batch numbers, one per landing period, reach the driver.
    """
    labelled = landing.withColumn("_batch", batch)
    numbers = sorted(r["_batch"] for r in labelled.select("_batch").distinct().collect()
                     if r["_batch"] is not None)
    for number in numbers:
        merge_sensor_days(spark, labelled.where(F.col("_batch") == number).drop("_batch"), table_path, number)
    return read_sensor_days(spark, table_path, landing.schema)


def _table_name(data_dir: str) -> str:
    """The same name for a landing folder whatever files it holds, so a table outlives new landings."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def upsert_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count landing table merged quarter by quarter into a stored sensor-day table."""
    counts = read_table(spark, data_dir, "loop_counts")
    path = work_dir(spark, "sensor_days", _table_name(data_dir))
    return merge_landed(spark, counts, path, landing_batch(F.col("loaded_at")))


LATEST_SENSOR_DAYS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data, chiave ORDER BY loaded_at DESC) AS rn FROM loop_counts)
WHERE rn = 1"""


def day_totals(latest: DataFrame) -> DataFrame:
    """data, chiave, loaded_at, flow_total (NULL when every hour is missing) and n_missing."""
    cells = F.array(*[F.col(c) for _, c in hour_column_map(latest.columns, COUNT_HOUR_PATTERN)])
    days = latest.select("data", "chiave", "loaded_at", F.transform(cells, parse_usual_count).alias("_flows"))
    known = F.filter("_flows", lambda flow: flow.isNotNull())
    return days.select("data", "chiave", "loaded_at",
                       F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, flow: total + flow)).alias("flow_total"),
                       (F.lit(24) - F.size(known)).alias("n_missing"))


def stream_sensor_day_latest(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Reads the count landing table as a stream and keeps the latest version of every sensor-day.

    The stream is processed to its end (an available-now trigger) and the
    per-day totals of the stored table are returned.
    """
    counts = read_table(spark, data_dir, "loop_counts")
    base = work_dir(spark, "sensor_day_stream", _table_name(data_dir))
    table_path = f"{base}/table"
    # The table may be one file or a folder of part files.
    source = spark.readStream.schema(counts.schema).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(f"{data_dir.rstrip('/')}/loop_counts*.parquet")
    query = (
        source.writeStream
        .foreachBatch(lambda df, epoch: merge_sensor_days(df.sparkSession, df, table_path, epoch))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return day_totals(read_sensor_days(spark, table_path, counts.schema))


_PARSED = [parse_number_sql(f"h{h:02d}") for h in range(24)]
SENSOR_DAY_TOTALS_SQL = "SELECT data, chiave, loaded_at, CASE WHEN n_missing < 24 THEN flow_total END AS flow_total, " \
    "CAST(n_missing AS INTEGER) AS n_missing FROM (SELECT data, chiave, loaded_at, " + \
    " + ".join(f"coalesce({p}, 0)" for p in _PARSED) + " AS flow_total, " + \
    " + ".join(f"CASE WHEN ({p}) IS NULL THEN 1 ELSE 0 END" for p in _PARSED) + \
    " AS n_missing FROM (" + LATEST_SENSOR_DAYS_SQL + "))"
