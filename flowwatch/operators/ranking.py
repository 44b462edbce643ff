"""Exact ranks, cumulative counts and percentiles over a whole table.

An unpartitioned window runs in one task, and the built-in ``percentile``
gathers every distinct value into one buffer. Both break down when a score
column has billions of rows. These helpers stay exact and distributed:

1. Count rows (and optional weights) per distinct value. The aggregation
   combines map-side, so a value shared by a third of all rows costs one
   row after the partial aggregate.
2. Put the distinct values into ordered buckets whose boundaries are
   approximate quantiles of the distinct values. The boundaries only
   balance the work; they never change a result.
3. Take running sums inside each bucket and add the totals of all earlier
   buckets, which form a table of at most ``n_buckets`` rows per group.

The result gives, for each distinct value, how many rows lie strictly
below it, from which average ranks, cumulative true and false positives
and exact interpolated percentiles follow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucket_bounds(counts: DataFrame, value: str, n_buckets: int) -> list[float]:
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.approxQuantile(value, probs, 1.0 / (4 * n_buckets))
    return sorted({b for b in bounds if b is not None and math.isfinite(b)})


def cumulative_counts(df: DataFrame, value: str, groups: Sequence[str] = (),
                      weights: dict | None = None,
                      n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct (groups, value) with counts before and in total.

    ``weights`` maps output names to numeric Columns summed per value. The
    result has ``n`` (rows with this value), ``n_before`` (rows of the same
    group with a smaller value) and ``n_total`` (rows of the group), and the
    same three forms ``<w>``, ``<w>_before`` and ``<w>_total`` for every
    weight. NULL values are ignored.
    """
    weights = weights or {}
    groups = list(groups)
    sums = ["n", *weights]
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in weights.items()])
    )
    bounds = _bucket_bounds(counts, value, n_buckets)
    if bounds:
        bucketizer = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=value,
                                outputCol="_bucket", handleInvalid="keep")
        counts = bucketizer.transform(counts.withColumn(value, F.col(value).cast("double")))
    else:
        counts = counts.withColumn(value, F.col(value).cast("double")).withColumn("_bucket", F.lit(0.0))
    totals = counts.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sums])
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    totals = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_b_{c}").over(whole).alias(f"{c}_total") for c in sums],
    )
    # Without groups the totals table has at most n_buckets rows.
    totals_side = F.broadcast(totals) if not groups else totals
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        *groups, value, "_bucket", *sums,
        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{c}") for c in sums],
    ).join(totals_side, [*groups, "_bucket"])
    return ranked.select(
        *groups, value, *sums,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{c}_before") for c in sums],
        *[F.col(f"{c}_total") for c in sums],
    )


def average_rank_table(df: DataFrame, value: str, groups: Sequence[str] = (),
                       n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct value: its average rank (ties share the mean rank) over the row count."""
    cum = cumulative_counts(df, value, groups, n_buckets=n_buckets)
    return cum.select(
        *groups, value,
        ((F.col("n_before") + (F.col("n") + F.lit(1)) / F.lit(2.0)) / F.col("n_total")).alias("_rank_norm"))


def rank_normalize(df: DataFrame, value: str, output: str, groups: Sequence[str] = (),
                   n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``output``: the average rank of ``value`` divided by the number of rows.

    Values 0, 0, 5, 9 give 0.375, 0.375, 0.75 and 1. NULL values give NULL
    and do not count. The join back to the rows becomes a broadcast when
    the distinct values are few, and adaptive execution splits the
    partition of a very common value otherwise.
    """
    table = average_rank_table(df, value, groups, n_buckets).withColumnRenamed("_rank_norm", output)
    keyed = df.withColumn("_rank_key", F.col(value).cast("double"))
    table = table.withColumnRenamed(value, "_rank_key")
    return keyed.join(table, [*groups, "_rank_key"], "left").drop("_rank_key")


def exact_percentiles(df: DataFrame, value: str, probabilities: Sequence[float],
                      groups: Sequence[str] = (), n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks.

    ``probabilities`` are fractions (0.99 for P99). The value at position
    ``p * (n - 1)`` of the sorted non-NULL values is interpolated between
    the two order statistics around it: P99 of 1, 2, 3, 4, 100 is 96.16. One row per group and
    probability with columns ``p`` and ``value``; the value is NULL for a
    group without values.
    """
    groups = list(groups)
    cum = cumulative_counts(df, value, groups, n_buckets=n_buckets)
    sizes = (df.where(F.col(value).isNotNull()).groupBy(*groups)
             .agg(F.count(F.lit(1)).alias("_size")))
    if not groups:
        # A global count always yields one row, so an empty table still gets NULL percentiles.
        sizes = df.agg(F.count(F.col(value)).alias("_size"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    positions = sizes.select(*groups, F.explode(probs).alias("p"), "_size").select(
        *groups, "p", (F.col("p") * (F.col("_size") - F.lit(1))).alias("_pos"))
    positions = positions.select(
        *groups, "p", "_pos",
        F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_k"))
    cond = (F.col("_k") >= F.col("n_before")) & (F.col("_k") < F.col("n_before") + F.col("n"))
    if groups:
        cond = cond & F.expr(" AND ".join(f"positions.{g} <=> cum.{g}" for g in groups))
        joined = positions.alias("positions").join(cum.alias("cum"), cond, "left")
        keys = [F.col(f"positions.{g}").alias(g) for g in groups]
    else:
        # At most two positions per probability: a small broadcast side.
        joined = F.broadcast(positions.alias("positions")).join(cum.alias("cum"), cond, "left")
        keys = []
    picked = joined.select(*keys, "p", "_pos", "_k", F.col(f"cum.{value}").alias("_v"))
    lo, hi = F.floor("_pos"), F.ceil("_pos")
    agg = picked.groupBy(*groups, "p").agg(
        F.max("_pos").alias("_pos"),
        F.max(F.when(F.col("_k") == F.floor("_pos"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_k") == F.ceil("_pos"), F.col("_v"))).alias("_hi"),
    )
    # lo + d * (hi - lo) is exact when both order statistics are equal, so a
    # threshold that falls on a tied value equals that value.
    interpolated = F.when((hi == lo) | (F.col("_lo") == F.col("_hi")), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_pos") - lo) * (F.col("_hi") - F.col("_lo")))
    return agg.select(*groups, "p", interpolated.alias("value"))


def percentile_value(df: DataFrame, value: str, probability: float, output: str = "threshold",
                     n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """A one-row DataFrame holding the exact percentile of ``value`` as ``output``."""
    return exact_percentiles(df, value, [probability], n_buckets=n_buckets).select(
        F.col("value").alias(output))


def with_scalar(df: DataFrame, scalar_row: DataFrame) -> DataFrame:
    """Appends the columns of a one-row DataFrame to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(scalar_row))
