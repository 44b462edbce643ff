"""Stored tables that are built once and reread afterwards.

A stored table is a folder of append-only builds. Each build is written to
its own sub-folder and becomes visible only when a row naming it is added
to the folder's manifest, after the write has committed. A reader takes the
newest complete build, so a failed or concurrent build never exposes a half
written table, and a forced rebuild removes nothing.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_builds"

#: Bytes of landed files that one task reads, where their row groups allow it, and those behind one part of a shuffle.
#: Sorted days take about 25 times their landed size in memory. Small parts of a shuffle are joined up to the first size.
TASK_BYTES, SHUFFLED_BYTES = 8 << 20, 8 << 20


def _manifest_path(path: str) -> str:
    return f"{path.rstrip('/')}/{MANIFEST}"


def latest_build(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete build under ``path``, or None."""
    try:
        manifest = spark.read.schema("build string, created timestamp_ntz").json(_manifest_path(path))
        rows = manifest.agg(F.max(F.struct("created", "build")).alias("m")).collect()
    except AnalysisException:
        return None
    if not rows or rows[0]["m"] is None:
        return None
    return f"{path.rstrip('/')}/{rows[0]['m']['build']}"


def _add_build(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Lets ``write`` fill a new folder under ``path`` and then names it in the manifest; returns the folder."""
    created = _dt.datetime.now()
    build = f"build-{created:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{build}"
    write(target)
    record = spark.createDataFrame([(build, created)], "build string, created timestamp_ntz")
    record.coalesce(1).write.mode("append").json(_manifest_path(path))
    return target


def stored_model(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Loads the fitted model at ``path``, fitting and saving it first if needed."""
    folder = latest_build(spark, path)
    if folder is None:
        folder = _add_build(spark, path, lambda target: fit().save(target))
    return PipelineModel.load(folder)


def write_build(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
    """Writes ``df`` as a new build of the stored table at ``path``; returns its folder."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _add_build(spark, path, writer.parquet)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                force: bool = False, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Reads the stored table at ``path``, building and storing it first if needed.

    ``build`` is called only when no complete build exists or ``force`` is
    true. Partition columns are derived by the caller and appear in the
    result like any other column.
    """
    folder = None if force else latest_build(spark, path)
    if folder is None:
        folder = write_build(spark, build(), path, partition_by, sort_within)
    return spark.read.parquet(folder)


def _code_digest() -> str:
    import pathlib

    root = pathlib.Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()


def _file_state(df: DataFrame) -> tuple:
    """Number of the files behind a scan, and a sum over their paths, sizes and times; one row for each file."""
    files = [unquote(file) for file in df.inputFiles()]
    if not files:
        return (0, None)
    # Without its content column, this source only lists.
    listed = df.sparkSession.read.format("binaryFile").load(files).select(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    return tuple(listed.agg(F.count("*"), F.sum("file")).first())


@contextmanager
def sized_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Gives the jobs run inside as many tasks as their landed input needs.

    With a fixed number of tasks, the memory of one would grow with the
    input, and what doesn't fit would be spilled. A session that already has
    more or smaller tasks keeps them.
    """
    conf = inputs[0].sparkSession.conf
    names = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = [conf.get(name) for name in names]
    needed = math.ceil(sum(_file_bytes(df) for df in inputs) / SHUFFLED_BYTES)
    conf.set(names[0], max(int(before[0]), needed))
    if before[1] == "134217728b":  # nobody has chosen a size
        conf.set(names[1], TASK_BYTES)
    if before[2] == "67108864b":
        conf.set(names[2], TASK_BYTES)
    try:
        yield
    finally:
        for name, value in zip(names, before, strict=True):
            conf.set(name, value)


def _file_bytes(df: DataFrame) -> int:
    files = [unquote(file) for file in df.inputFiles()]
    return df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0 if files else 0


def input_signature(*frames: DataFrame, params: str = "") -> str:
    """A short digest of the files behind some scans and of this library's code.

    Stored tables are keyed by it, so new files, files written over in
    place, or a new version of the code never reuse an old build.
    """
    digest = hashlib.sha1(_code_digest().encode())
    digest.update(params.encode())
    for df in frames:
        digest.update(repr(_file_state(df)).encode())
    return digest.hexdigest()[:16]


def export_csv(df: DataFrame, path: str, json_columns: tuple[str, ...] = ()) -> str:
    """Writes ``df`` as CSV with a header; array and struct columns as JSON text."""
    out = df.withColumns({c: F.to_json(F.col(c)) for c in json_columns}) if json_columns else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def export_json(df: DataFrame, path: str) -> str:
    """Writes ``df`` as JSON lines, nested columns kept as nested objects."""
    df.write.mode("errorifexists").json(path)
    return path
