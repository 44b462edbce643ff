"""Calendar, day-type and weather expressions for hourly timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch import settings

def wall_clock(moment) -> Column:
    """A timestamp_ntz literal for a naive datetime (or an ISO text), read as wall clock.

    The value goes through its ISO text, so neither the Python process's
    zone nor the session zone can shift it.
    """
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return F.lit(text).cast("timestamp_ntz")


# WMO weather interpretation codes and their labels.
WEATHER_LABELS = {
    0: "clear",
    1: "mainly clear",
    2: "partly cloudy",
    3: "overcast",
    45: "fog",
    48: "rime fog",
    51: "light drizzle",
    53: "moderate drizzle",
    55: "heavy drizzle",
    56: "light freezing drizzle",
    57: "heavy freezing drizzle",
    61: "light rain",
    63: "moderate rain",
    65: "heavy rain",
    66: "light freezing rain",
    67: "heavy freezing rain",
    71: "light snow",
    73: "moderate snow",
    75: "heavy snow",
    77: "snow grains",
    80: "light showers",
    81: "moderate showers",
    82: "violent showers",
    85: "light snow showers",
    86: "heavy snow showers",
    95: "thunderstorm",
    96: "thunderstorm with light hail",
    99: "thunderstorm with heavy hail",
}

DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weather_label(code: Column) -> Column:
    """WMO description of a weather code; other codes and NULL give 'unknown'."""
    pairs = []
    for key, label in WEATHER_LABELS.items():
        pairs.extend([F.lit(key), F.lit(label)])
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, code), F.lit("unknown"))


def is_wet(precipitation: Column, threshold: float = settings.WET_PRECIPITATION) -> Column:
    """Precipitation strictly above the threshold; missing precipitation is dry."""
    return F.coalesce(precipitation, F.lit(0.0)) > F.lit(threshold)


def with_calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds hour, dow (Monday 0), month, English day_name and is_weekend."""
    t = F.col(ts)
    dow = F.weekday(t)
    return df.withColumns({
        "hour": F.hour(t),
        "dow": dow,
        "month": F.month(t),
        "day_name": F.date_format(t, "EEEE"),
        "is_weekend": dow >= 5,
    })


def holiday_days(calendar: DataFrame) -> DataFrame:
    """One row per calendar day: national flag and name, local flag.

    ``calendar`` has ``day``, ``name`` and ``scope`` ('national' or 'local').
    The result has at most one row per day, so it can be joined without
    multiplying rows.
    """
    national = F.col("scope") == "national"
    return (
        calendar.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.coalesce(F.max(national), F.lit(False)).alias("is_national_holiday"),
            F.min(F.when(national, F.col("name"))).alias("holiday_name"),
            F.coalesce(F.max(F.col("scope") == "local"), F.lit(False)).alias("is_local_holiday"),
        )
    )


def with_holidays(df: DataFrame, calendar: DataFrame, day: str = "day") -> DataFrame:
    """Adds holiday flags and the day type: holiday beats weekend beats workday.

    The calendar has at most one row per day of the period, so its size is
    bounded by the number of days and it is broadcast.
    """
    days = holiday_days(calendar).withColumnRenamed("day", "_holiday_day")
    joined = df.join(F.broadcast(days), F.col(day) == F.col("_holiday_day"), "left").drop("_holiday_day")
    national = F.coalesce(F.col("is_national_holiday"), F.lit(False))
    local = F.coalesce(F.col("is_local_holiday"), F.lit(False))
    return joined.withColumns({
        "is_national_holiday": national,
        "is_local_holiday": local,
        "day_type": F.when(national | local, F.lit("holiday"))
        .when(F.col("is_weekend"), F.lit("weekend"))
        .otherwise(F.lit("workday")),
    })
