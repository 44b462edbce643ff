"""What the corpus operators share: word rules, stored steps and row packing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.session import work_dir

#: The characters that separate words: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none.

    All separators become one plain space first, because splitting at a
    single plain character needs no regular expression.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.array_remove(F.split(plain, " "), "")


def new_folder(spark: SparkSession, step: str) -> str:
    """A fresh folder for one step, in the shared folder of ``spark.checkpoint.dir``."""
    return work_dir(spark, "llm", f"{step}-{uuid.uuid4().hex}")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps start from the files, so a lost executor costs no repeat of
    the work before them and several readers don't compute it again.
    """
    folder = new_folder(df.sparkSession, step)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_meanwhile(df: DataFrame, step: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a step that only the work inside the block reads; its files are removed afterwards."""
    spark = df.sparkSession
    folder = new_folder(spark, step)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.option("compression", "zstd").parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
