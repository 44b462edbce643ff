"""The master panel: one row per chosen sensor and hour with all features.

Plan shape: both exports are cut to the chosen sensors by a broadcast semi
join (the choice holds at most ``n_sensors`` keys), deduplicated per
sensor-day by an aggregation, and joined while still wide. The join reuses
the hash partitioning the two aggregations leave on (day, sensor), so it
adds no exchange, and it moves 24 times fewer rows than a join of hourly
rows would. One generator then unpivots counts and accuracy together.
Weather (one row per hour of the period) and the holiday calendar (one row
per day) are broadcast. The only shuffle of hourly rows is the one that
groups each sensor's series for the lag and rolling windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import with_calendar_parts, with_holidays
from flowwatch.functions.cells import hour_column_map, parse_accuracy, parse_count, parse_usual_accuracy, slot_timestamp
from flowwatch.operators.features import with_lag_features, with_quality_flags, with_rolling_features
from flowwatch.sources.exports import (
    ACCURACY_HOUR_PATTERN,
    COUNT_HOUR_PATTERN,
    COUNT_METADATA,
    ingest_weather_payloads,
    latest_versions,
)

MASTER_COLUMNS = (
    "sensor_id", "ts", "day", "station_id", "street", "direction", "lon", "lat", "flow",
    "accuracy", "temperature_2m", "precipitation", "rain", "snowfall", "wind_speed_10m",
    "weather_code", "hour", "dow", "month", "day_name", "is_weekend", "is_national_holiday",
    "holiday_name", "is_local_holiday", "day_type", "lag_1h", "lag_24h", "lag_168h",
    "rolling_mean_24h", "rolling_std_24h", "is_reliable", "is_usable",
)


def reliable_hours(raw_counts: DataFrame, raw_accuracy: DataFrame,
                   reliable_at: float = settings.RELIABLE_ACCURACY) -> DataFrame:
    """Number of reliable accuracy hours (``n_reliable``) of every sensor of the count export, 0 if it has none."""
    candidates = raw_counts.select(F.col("chiave").alias("sensor_id")).distinct()
    # Reliable hours are counted in each row before the latest version is
    # chosen, so that choice shuffles a key, a version and one number instead
    # of 24 text cells. Rows equal in key and version are copies. As this
    # reads every cell of every sensor, the cells stay where they are instead
    # of being packed into a text first.
    cells = F.array(*[F.col(c) for _, c in hour_column_map(raw_accuracy.columns, ACCURACY_HOUR_PATTERN)])
    shares = F.transform(cells, parse_usual_accuracy)
    per_row = raw_accuracy.select("chiave", "data_2", "loaded_at", F.size(F.filter(shares, lambda s: s >= reliable_at)).alias("_n"))
    per_sensor = per_row.groupBy("chiave", "data_2").agg(F.max_by("_n", "loaded_at").alias("_n")).groupBy(
        F.col("chiave").alias("sensor_id")).agg(F.sum("_n").alias("n_reliable"))
    return candidates.join(per_sensor, "sensor_id", "left").select(
        "sensor_id", F.coalesce("n_reliable", F.lit(0)).cast("bigint").alias("n_reliable"))


def top_sensors_by_quality(raw_counts: DataFrame, raw_accuracy: DataFrame,
                           n: int = settings.N_SENSORS,
                           reliable_at: float = settings.RELIABLE_ACCURACY) -> DataFrame:
    """The ``n`` sensors with the most reliable accuracy hours among those with counts.

    Candidates are the sensors of the count export; a candidate with no
    reliable hour has 0 and stays eligible. Ties go to the lower sensor id.
    Columns: rank, sensor_id, n_reliable.
    """
    return most_reliable(reliable_hours(raw_counts, raw_accuracy, reliable_at), n)


def most_reliable(hours: DataFrame, n: int) -> DataFrame:
    """The first ``n`` sensors of ``reliable_hours``, with their rank."""
    ranked = hours.orderBy(F.desc("n_reliable"), F.asc("sensor_id")).limit(n)
    # At most n rows remain, so a window without partitions is cheap here.
    order = Window.orderBy(F.desc("n_reliable"), F.asc("sensor_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "sensor_id", "n_reliable")


def hourly_panel(raw_counts: DataFrame, raw_accuracy: DataFrame) -> DataFrame:
    """Counts and accuracy of each sensor-day, joined wide and unpivoted to hours.

    One row per hour of every sensor-day in the count export, with the
    accuracy of the same hour (NULL when that sensor-day has none).
    """
    count_pairs = hour_column_map(raw_counts.columns, COUNT_HOUR_PATTERN)
    acc_pairs = dict((h, c) for h, c in hour_column_map(raw_accuracy.columns, ACCURACY_HOUR_PATTERN))
    counts = latest_versions(raw_counts, ["data", "chiave"])
    accuracy = latest_versions(raw_accuracy, ["data_2", "chiave"]).select(
        F.col("data_2").alias("_acc_day"), F.col("chiave").alias("_acc_sensor"),
        *[F.col(c).alias(f"_acc_{h:02d}") for h, c in acc_pairs.items()])
    wide = counts.join(
        accuracy,
        (counts["data"] == accuracy["_acc_day"]) & (counts["chiave"] == accuracy["_acc_sensor"]),
        "left",
    )
    meta = []
    for src, dst in COUNT_METADATA.items():
        if src in counts.columns:
            meta.append(F.col(src).alias(dst))
        else:
            kind = "double" if dst in ("lon", "lat") else "string"
            meta.append(F.lit(None).cast(kind).alias(dst))
    cells = F.array(*[
        F.struct(F.lit(h).alias("_hour"), F.col(c).alias("_count"), F.col(f"_acc_{h:02d}").alias("_acc"))
        for h, c in count_pairs
    ])
    long = wide.select(
        F.col("chiave").alias("sensor_id"), F.col("id_uni").alias("station_id"),
        F.to_date("data").alias("day"), *meta, F.inline(cells))
    return long.select(
        "sensor_id",
        slot_timestamp(F.col("day"), F.col("_hour")).alias("ts"),
        "day", "station_id", "street", "direction", "lon", "lat",
        parse_count(F.col("_count")).alias("flow"),
        parse_accuracy(F.col("_acc")).alias("accuracy"),
    )


def build_master(raw_counts: DataFrame, raw_accuracy: DataFrame, payloads: DataFrame,
                 calendar: DataFrame, n_sensors: int | None = settings.N_SENSORS,
                 weather: DataFrame | None = None, reliable: DataFrame | None = None) -> DataFrame:
    """The hourly master panel of the best ``n_sensors`` sensors (all if None).

    ``weather`` may be a stored hourly weather table; otherwise it is built
    from the payloads. ``reliable`` may hold the stored ``reliable_hours``.
    The columns are listed in ``MASTER_COLUMNS``.
    """
    if n_sensors is not None:
        reliable = reliable_hours(raw_counts, raw_accuracy) if reliable is None else reliable
        chosen = F.broadcast(most_reliable(reliable, n_sensors).select(F.col("sensor_id").alias("chiave")))
        raw_counts = raw_counts.join(chosen, "chiave", "left_semi")
        raw_accuracy = raw_accuracy.join(chosen, "chiave", "left_semi")
    hourly = hourly_panel(raw_counts, raw_accuracy)
    if weather is None:
        weather = ingest_weather_payloads(payloads)
    # Weather holds one row per hour of the period whatever the number of sensors.
    panel = hourly.join(F.broadcast(weather), "ts", "left")
    panel = with_calendar_parts(panel)
    panel = with_holidays(panel, calendar)
    panel = with_lag_features(panel)
    panel = with_rolling_features(panel)
    panel = with_quality_flags(panel)
    return panel.select(*MASTER_COLUMNS)
