"""Profiles of the hourly panel: the tables behind the exploratory charts.

All are aggregates that Spark plans as partial and final stages. Exact
percentiles go through the distributed helper in ``ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.calendar import DAY_NAMES, is_wet, weather_label
from flowwatch.operators.ranking import exact_percentiles, with_scalar


def dataset_overview(master: DataFrame) -> DataFrame:
    """One row: n_rows, n_sensors, first_ts, last_ts."""
    return master.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sensor_catalog(flows: DataFrame) -> DataFrame:
    """Per sensor: first known metadata, observed hours and mean flow, busiest first.

    Hours are first counted for each spelling of a sensor's metadata. Of
    these there are few, and the numbers kept for them can be updated in
    place, so the hours are neither sorted nor shuffled.
    """
    names = ["station_id", "street", "direction", "lon", "lat"]
    spellings = flows.groupBy("sensor_id", *names).agg(
        F.min("ts").alias("t"), F.count("flow").alias("n"), F.sum("flow").alias("total"))

    def first_known(column: str):
        return F.min(F.when(F.col(column).isNotNull(), F.struct("t", F.col(column).alias("v"))))["v"].alias(column)

    return spellings.groupBy("sensor_id").agg(
        *[first_known(c) for c in names], F.sum("n").alias("n_hours"), F.try_divide(F.sum("total"), F.sum("n")).alias("mean_flow"),
    ).orderBy(F.desc_nulls_last("mean_flow"), F.asc("sensor_id"))


def describe_column(df: DataFrame, column: str = "flow",
                    percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, std (sample), min, exact percentiles p25/p50/p75 and max."""
    basic = df.agg(
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )
    names = [f"p{int(round(p * 100)):02d}" for p in percentiles]
    pct = exact_percentiles(df, column, percentiles).groupBy().pivot("p", list(percentiles)).agg(
        F.first("value")).toDF(*names)
    return with_scalar(basic, pct).select("count", "mean", "std", "min", *names, "max")


def missing_and_zero(df: DataFrame, column: str = "flow") -> DataFrame:
    """Counts and shares of NULL and of zero values over all rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(column).isNull()).alias("n_missing"),
        F.count_if(F.col(column) == 0).alias("n_zero"),
    )
    return counts.withColumns({
        "share_missing": F.coalesce(F.try_divide(F.col("n_missing"), F.col("n_rows")), F.lit(0.0)),
        "share_zero": F.coalesce(F.try_divide(F.col("n_zero"), F.col("n_rows")), F.lit(0.0)),
    })


def histogram(spark: SparkSession, df: DataFrame, column: str = "flow", bins: int = 80,
              log: bool = False) -> DataFrame:
    """Equal-width histogram: bin (1 to bins), lo, hi, count; empty bins included.

    Bin i covers [lo, hi) and the last bin also holds the maximum. With
    ``log`` the values are ln(1 + x) and values at or below -1 are dropped.
    If every value is equal, the range reaches half a unit to either side.
    """
    values = df.where(F.col(column).isNotNull())
    if log:
        values = values.where(F.col(column) > -1).select(F.log1p(column).alias("_x"))
    else:
        values = values.select(F.col(column).cast("double").alias("_x"))
    half = F.when(F.min("_x") == F.max("_x"), 0.5).otherwise(0.0)
    bounds = values.agg((F.min("_x") - half).alias("_min"), (F.max("_x") + half).alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    guess = F.floor((F.col("_x") - F.col("_min")) / width).cast("int") + F.lit(1)
    # Rounding can put a value on an edge one bin off; the edges as returned decide.
    placed = (F.when(F.col("_x") >= F.col("_min") + guess * width, guess + 1)
              .when(F.col("_x") < F.col("_min") + (guess - 1) * width, guess - 1).otherwise(guess))
    index = F.least(placed, F.lit(bins))
    counted = with_scalar(values, bounds).groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # The bin numbers are a parameter, independent of the data size.
    grid = with_scalar(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), bounds)
    lo = F.col("_min") + (F.col("bin") - 1) * width
    hi = F.col("_min") + F.col("bin") * width
    return grid.join(counted, "bin", "left").where(F.col("_min").isNotNull()).select(
        "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    ).orderBy("bin")


def weekly_profile(master: DataFrame) -> DataFrame:
    """Mean non-NULL flow per (dow, hour), with the English day name."""
    return master.groupBy("dow", "day_name", "hour").agg(F.avg("flow").alias("mean_flow")) \
        .orderBy("dow", "hour")


def weekly_matrix(master: DataFrame) -> DataFrame:
    """One row per hour, one column per weekday (monday to sunday)."""
    wide = master.groupBy("hour").pivot("dow", list(range(7))).agg(F.avg("flow"))
    return wide.toDF("hour", *[d.lower() for d in DAY_NAMES]).orderBy("hour")


def monthly_matrix(master: DataFrame) -> DataFrame:
    """One row per month, columns h00 to h23 with the mean flow of that hour."""
    wide = master.groupBy("month").pivot("hour", list(range(24))).agg(F.avg("flow"))
    return wide.toDF("month", *[f"h{h:02d}" for h in range(24)]).orderBy("month")


def hourly_dispersion(master: DataFrame) -> DataFrame:
    """Mean and sample std of flow per (is_weekend, hour), and the largest over the smallest std."""
    stats = master.groupBy("is_weekend", "hour").agg(
        F.avg("flow").alias("mean_flow"), F.stddev_samp("flow").alias("std_flow"))
    ratio = stats.agg(F.max("std_flow").alias("_hi"), F.min("std_flow").alias("_lo")).select(
        F.when(F.col("_lo") != 0, F.col("_hi") / F.col("_lo")).alias("std_ratio"))
    return with_scalar(stats, ratio).orderBy("is_weekend", "hour")


def rain_effect(master: DataFrame) -> DataFrame:
    """Per hour of reliable rows: wet and dry mean flow and the percentage change."""
    wet = is_wet(F.col("precipitation"))
    per_hour = master.where(F.col("is_reliable")).groupBy("hour").agg(
        F.avg(F.when(wet, F.col("flow"))).alias("wet_mean"),
        F.avg(F.when(~wet, F.col("flow"))).alias("dry_mean"),
    ).withColumn("change_pct", F.when(
        F.col("dry_mean") != 0, (F.col("wet_mean") - F.col("dry_mean")) / F.col("dry_mean") * 100))
    mean = per_hour.agg(F.avg("change_pct").alias("mean_change_pct"))
    return with_scalar(per_hour, mean).orderBy("hour")


def rain_distribution(master: DataFrame) -> DataFrame:
    """Box-plot statistics of flow, wet against dry hours."""
    rows = master.where(F.col("flow").isNotNull()).select(
        is_wet(F.col("precipitation")).alias("wet"), F.col("flow").cast("double").alias("flow"))
    quart = exact_percentiles(rows, "flow", [0.25, 0.5, 0.75], groups=["wet"]) \
        .groupBy("wet").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value")).toDF("wet", "q1", "median", "q3")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per wet value: at most two rows.
    joined = rows.join(F.broadcast(quart), "wet")
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy("wet", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("flow") >= low_fence, F.col("flow"))).alias("whisker_low"),
        F.max(F.when(F.col("flow") <= high_fence, F.col("flow"))).alias("whisker_high"),
        F.count_if((F.col("flow") < low_fence) | (F.col("flow") > high_fence)).alias("_out"),
    )
    return whiskers.select("wet", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                           F.col("_out").alias("n_outliers")).orderBy("wet")


def network_hourly(master: DataFrame) -> DataFrame:
    """Per hour: mean flow over sensors, sensors with a flow, and the hour's weather."""
    return master.groupBy("ts").agg(
        F.avg("flow").alias("mean_flow"),
        F.count("flow").alias("n_sensors"),
        F.max("temperature_2m").alias("temperature_2m"),
        F.max("precipitation").alias("precipitation"),
    ).orderBy("ts")


def sensor_reliability(master: DataFrame) -> DataFrame:
    """Share of reliable hours per sensor, worst first."""
    return master.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_reliable").alias("n_reliable")
    ).withColumn("share_reliable", F.col("n_reliable") / F.col("n_rows")) \
        .orderBy("share_reliable", "sensor_id")


def accuracy_bands(master: DataFrame) -> DataFrame:
    """Shares of rows with accuracy >= 80, < 50 and missing, over all rows."""
    counts = master.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("accuracy") >= 80).alias("_high"),
        F.count_if(F.col("accuracy") < 50).alias("_low"),
        F.count_if(F.col("accuracy").isNull()).alias("_missing"),
    )
    def share(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("n_rows")), F.lit(0.0))

    return counts.select("n_rows", share("_high").alias("share_high"), share("_low").alias("share_low"),
                         share("_missing").alias("share_missing"))


def daily_accuracy(accuracy: DataFrame) -> DataFrame:
    """Mean accuracy and number of known hours per sensor and day."""
    return accuracy.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.avg("accuracy").alias("mean_accuracy"), F.count("accuracy").alias("n_hours"))


def day_type_profile(master: DataFrame) -> DataFrame:
    """Mean flow per (day_type, hour) over reliable hours."""
    return master.where(F.col("is_reliable")).groupBy("day_type", "hour").agg(
        F.avg("flow").alias("mean_flow"), F.count("flow").alias("n")).orderBy("day_type", "hour")


def weather_profile(master: DataFrame) -> DataFrame:
    """Mean flow and observed hours per weather label, lowest mean first."""
    return master.groupBy(weather_label(F.col("weather_code")).alias("weather_label")).agg(
        F.avg("flow").alias("mean_flow"), F.count("flow").alias("n_hours")
    ).orderBy(F.asc_nulls_last("mean_flow"), "weather_label")


def label_weather(weather: DataFrame) -> DataFrame:
    """ts, weather_code and its weather_label."""
    return weather.select("ts", "weather_code", weather_label(F.col("weather_code")).alias("weather_label"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value of ``column``, most frequent first."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc(column))


def observed_holidays(master: DataFrame) -> DataFrame:
    """Distinct national holidays (day, holiday_name) present in the panel."""
    return master.where(F.col("is_national_holiday")).select("day", "holiday_name").distinct().orderBy("day")


def approx_percentiles(flows: DataFrame, probabilities: Sequence[float] = (0.05, 0.5, 0.95),
                       accuracy: int = 10_000, value: str = "flow", key: str = "sensor_id") -> DataFrame:
    """Approximate per-sensor percentiles from mergeable quantile sketches.

    The sketch has a rank error of about 1 / ``accuracy`` of the count and
    merges map-side, so no sensor's values are gathered in one place.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    sketch = F.percentile_approx(value, list(probabilities), accuracy)
    agg = flows.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_day_percentiles(days: DataFrame) -> DataFrame:
    """``approx_percentiles`` of days with their 24 ``flows``.

    Whole days go to their sensor first. Otherwise each task would send a
    sketch for each sensor, and their number grows with the square of the input.
    """
    dealt = days.select("sensor_id", "flows").repartition("sensor_id")
    return approx_percentiles(dealt.select("sensor_id", F.explode("flows").alias("flow")))


def top_by_count(flows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (station_id, sensor_id) pairs with most rows."""
    return flows.groupBy("station_id", "sensor_id").agg(F.count(F.lit(1)).alias("n_rows")).orderBy(
        F.desc("n_rows"), F.asc("station_id"), F.asc("sensor_id")).limit(n)


def top_by_mean(master: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` sensors with the highest mean non-NULL flow."""
    return master.where(F.col("flow").isNotNull()).groupBy("sensor_id").agg(
        F.avg("flow").alias("mean_flow")).orderBy(F.desc("mean_flow"), F.asc("sensor_id")).limit(n)
