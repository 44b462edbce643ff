"""Wide daily exports to long hourly tables.

The count and accuracy exports hold one row per sensor and day with 24
hour cells. Rows may arrive twice or be corrected later, so each sensor-day
first keeps its latest version. Deduplication is an aggregation (``max`` of
a struct led by the version time), which combines copies map-side before
the shuffle; a sensor-day landed many times never gathers its copies in one
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.cells import (
    ACCURACY_STEPS,
    NUMBER_STEPS,
    QUICK_ACCURACY_STEPS,
    QUICK_NUMBER_STEPS,
    hour_column_map,
    parse_accuracy,
    parse_count,
    slot_timestamp,
)

COUNT_HOUR_PATTERN = r"^h(\d{2})$"
ACCURACY_HOUR_PATTERN = r"^acc_h(\d{2})$"

# Optional metadata of the count export; absent in some years.
COUNT_METADATA = {
    "nome_via": "street",
    "direzione": "direction",
    "longitudine": "lon",
    "latitudine": "lat",
}

TABLES = ("loop_counts", "loop_accuracy", "weather_payloads", "road_events", "holiday_calendar")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one landed table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def union_exports(exports: Iterable[DataFrame]) -> DataFrame:
    """Stacks exports whose columns differ, matched by name; a column that one lacks is NULL in its rows.

    All rows and columns stay. Columns come in the order of their names, so
    the order of the exports doesn't matter.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
    return stacked.select(*(f"`{name}`" for name in sorted(stacked.columns)))


def latest_versions(raw: DataFrame, key: list[str], version: str = "loaded_at") -> DataFrame:
    """Keeps, for each key, the row with the greatest ``version``.

    Exact repeats collapse into one row. Ties on the version between
    different rows are broken by the remaining columns, so the result does
    not depend on arrival order. Rows are sorted by the key in its order on
    their way, so a key led by the sensor keeps its repeated metadata
    together, where it takes little room.
    """
    others = [c for c in raw.columns if c not in key and c != version]
    latest = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others]))
    return (
        raw.groupBy(*key)
        .agg(latest.alias("_latest"))
        .select(*key, "_latest.*")
        .select(*raw.columns)
    )


# Hour cells of a day travel as one text: this character ends a cell, the other stands for a missing one.
CELL_END, NO_CELL = "\x02", "\x01"


def packed_cells(columns: list[str]) -> Column:
    """Hour cells as one text, a fraction of the size of 24 columns.

    Such texts compare like the lists of their cells, missing cells first.
    No readable cell holds a control character; where one of the two above
    occurs, '?' replaces it, so an unreadable cell stays unreadable.
    """
    def joined(cells: list[Column]) -> Column:
        return F.concat_ws(CELL_END, *[F.coalesce(cell, F.lit(NO_CELL)) for cell in cells])

    cells = [F.col(c) for c in columns]
    whole = F.concat_ws("", *cells)
    return F.when(whole.contains(NO_CELL) | whole.contains(CELL_END),
                  joined([F.translate(cell, NO_CELL + CELL_END, "??") for cell in cells])).otherwise(joined(cells))


def parsed_cells(packed: Column, steps: Sequence[Callable[[Column], Column]]) -> Column:
    """The values of ``packed_cells``, in order, after each of the parsing steps."""
    return reduce(F.transform, steps, F.split(packed, CELL_END))


#: Any character that isn't part of a plain number or of the packing.
UNUSUAL = rf"[^0-9.+\-eE{CELL_END}{NO_CELL}]"


def parsed_counts(packed: Column) -> Column:
    """The counts of ``packed_cells``; nearly all days hold plain numbers only, so one look at the whole text saves one at each cell."""
    return F.when(packed.rlike(UNUSUAL), parsed_cells(packed, NUMBER_STEPS)).otherwise(parsed_cells(packed, QUICK_NUMBER_STEPS))


def parsed_shares(packed: Column) -> Column:
    """The accuracy percentages of ``packed_cells``, checked like the counts once each cell has lost its blanks and one '%'."""
    plain = F.regexp_replace(F.replace(packed, F.lit(" "), F.lit("")), rf"%(?={CELL_END}|\z)", "")
    return F.when(plain.rlike(UNUSUAL), parsed_cells(packed, ACCURACY_STEPS)).otherwise(parsed_cells(plain, QUICK_ACCURACY_STEPS))


def by_hour(days: DataFrame, values: str, name: str) -> DataFrame:
    """One row for each hour of a table of days: ``values`` becomes ``ts`` and ``name``, other columns stay."""
    others = [c for c in days.columns if c != values]
    hours = days.select(*others, F.posexplode(values).alias("_hour", name))
    return hours.select(*others, slot_timestamp(F.col("day"), F.col("_hour")).alias("ts"), name)


def landed_flows(raw_counts: DataFrame) -> DataFrame:
    """Every landed version of every sensor-day of the count export: sensor_id, day, loaded_at and the 24 flows."""
    cells = packed_cells([c for _, c in hour_column_map(raw_counts.columns, COUNT_HOUR_PATTERN)])
    return raw_counts.select(F.col("chiave").alias("sensor_id"), F.to_date("data").alias("day"), "loaded_at", cells.alias("_cells")).select(
        "sensor_id", "day", "loaded_at", parsed_counts(F.col("_cells")).alias("flows"))


def landed_shares(raw_accuracy: DataFrame) -> DataFrame:
    """Every landed version of every sensor-day of the accuracy export: sensor_id, day, loaded_at and the 24 shares."""
    cells = packed_cells([c for _, c in hour_column_map(raw_accuracy.columns, ACCURACY_HOUR_PATTERN)])
    return raw_accuracy.select(F.col("chiave").alias("sensor_id"), F.to_date("data_2").alias("day"), "loaded_at", cells.alias("_cells")).select(
        "sensor_id", "day", "loaded_at", parsed_shares(F.col("_cells")).alias("shares"))


def first_positions(raw_counts: DataFrame) -> DataFrame:
    """First known position of every sensor of the count export: sensor_id, lon, lat; no hour is read or shuffled for it."""
    places = [src for src, dst in COUNT_METADATA.items() if dst in ("lon", "lat")]
    known = raw_counts.select("data", "chiave", "loaded_at", *[
        (F.col(c) if c in raw_counts.columns else F.lit(None).cast("double")).alias(c) for c in places])
    return latest_versions(known, ["chiave", "data"]).groupBy(F.col("chiave").alias("sensor_id")).agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.to_date("data"), F.col(c).alias("v"))))["v"].alias(COUNT_METADATA[c]) for c in places])


def flow_days(raw_counts: DataFrame) -> DataFrame:
    """Latest version of every sensor-day of the count export.

    Columns: sensor_id, station_id, day, street, direction, lon, lat and
    flows, the 24 parsed counts. Metadata columns absent from the export are
    NULL.
    """
    pairs = hour_column_map(raw_counts.columns, COUNT_HOUR_PATTERN)
    present = [c for c in COUNT_METADATA if c in raw_counts.columns]
    latest = latest_versions(raw_counts.select(
        "data", "chiave", "loaded_at", "id_uni", packed_cells([c for _, c in pairs]).alias("_cells"), *present), ["chiave", "data"])
    meta = []
    for src, dst in COUNT_METADATA.items():
        if src in latest.columns:
            meta.append(F.col(src).alias(dst))
        else:
            kind = "double" if dst in ("lon", "lat") else "string"
            meta.append(F.lit(None).cast(kind).alias(dst))
    return latest.select(
        F.col("chiave").alias("sensor_id"), F.col("id_uni").alias("station_id"), F.to_date("data").alias("day"), *meta,
        parsed_counts(F.col("_cells")).alias("flows"))


def ingest_flow_export(raw_counts: DataFrame) -> DataFrame:
    """The count export as one clean row per sensor and hour.

    Columns: sensor_id, station_id, day, ts, flow, street, direction, lon,
    lat. ``flow`` is the parsed count, NULL when the cell is missing or not
    a finite number.
    """
    return by_hour(flow_days(raw_counts), "flows", "flow").select(
        "sensor_id", "station_id", "day", "ts", "flow", "street", "direction", "lon", "lat")


def accuracy_days(raw_accuracy: DataFrame) -> DataFrame:
    """Latest version of every sensor-day of the accuracy export: sensor_id, day and the 24 shares."""
    pairs = hour_column_map(raw_accuracy.columns, ACCURACY_HOUR_PATTERN)
    latest = latest_versions(raw_accuracy.select(
        "data_2", "chiave", "loaded_at", packed_cells([c for _, c in pairs]).alias("_cells")), ["chiave", "data_2"])
    return latest.select(F.col("chiave").alias("sensor_id"), F.to_date("data_2").alias("day"),
                         parsed_shares(F.col("_cells")).alias("shares"))


def ingest_accuracy_export(raw_accuracy: DataFrame) -> DataFrame:
    """The accuracy export as one row per sensor and hour: sensor_id, ts, accuracy."""
    return by_hour(accuracy_days(raw_accuracy), "shares", "accuracy").select("sensor_id", "ts", "accuracy")


WEATHER_VARIABLES = ("temperature_2m", "precipitation", "rain", "snowfall", "wind_speed_10m",
                     "weather_code")


def ingest_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Weather request payloads to one row per local hour.

    The i-th element of every variable list belongs to the i-th time. When
    requests overlap, an hour takes all its values from the request fetched
    last, the highest request id breaking a tie; NULL elements stay NULL.
    Columns: ts, temperature_2m, precipitation, rain, snowfall,
    wind_speed_10m, weather_code.
    """
    hourly = F.col("hourly")
    zipped = F.arrays_zip(
        hourly["time"].alias("time"),
        *[hourly[v].alias(v) for v in WEATHER_VARIABLES],
    )
    rows = payloads.select("request_id", "fetched_at", F.inline(zipped))
    rows = rows.select(
        F.to_timestamp_ntz(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("ts"),
        "fetched_at", "request_id", *WEATHER_VARIABLES,
    ).where(F.col("ts").isNotNull())
    latest = F.max(F.struct("fetched_at", "request_id", *WEATHER_VARIABLES))
    return (
        rows.groupBy("ts").agg(latest.alias("_w"))
        .select("ts", *[F.col("_w")[v].alias(v) for v in WEATHER_VARIABLES])
        .withColumns({v: F.col(v).cast("double") for v in WEATHER_VARIABLES if v != "weather_code"})
        .withColumn("weather_code", F.col("weather_code").cast("int"))
    )


def scan_date_range(raw_counts: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Long hourly count rows of the sensor-days from ``first_day`` to ``last_day`` inclusive.

    The filter is on the raw ISO day text, so it reaches the Parquet scan as
    a pushed predicate and row groups outside the range are skipped.
    Columns: sensor_id, ts, day, flow.
    """
    in_range = raw_counts.where(F.col("data").between(first_day, last_day))
    return ingest_flow_export(in_range).select("sensor_id", "ts", "day", "flow")


def _bad_cells(raw: DataFrame, key: list[str], day: str, pattern: str, parse, source: str,
               version: str = "loaded_at") -> DataFrame:
    """Unreadable cells of the latest version of each sensor-day of one export.

    Only the key and version of every row are shuffled to find the latest
    versions; of the cells, only the unreadable ones are shuffled, found by
    a narrow filter after the unpivot. Rows equal in key and version are
    copies, so one of them stands for all.
    """
    pairs = hour_column_map(raw.columns, pattern)
    latest = raw.groupBy(*key).agg(F.max(version).alias(version))
    cells = F.array(*[F.struct(F.lit(h).alias("_hour"), F.col(c).alias("raw")) for h, c in pairs])
    bad = (raw.select(*key, version, F.inline(cells))
           .where(F.col("raw").isNotNull() & parse(F.col("raw")).isNull())
           .dropDuplicates([*key, version, "_hour"])
           .join(latest, [*key, version], "left_semi"))
    return bad.select(
        F.lit(source).alias("source"), F.col("chiave").alias("sensor_id"),
        slot_timestamp(F.to_date(day), F.col("_hour")).alias("ts"), "raw")


def quarantine_bad_cells(raw_counts: DataFrame, raw_accuracy: DataFrame) -> DataFrame:
    """Cells that are present but unreadable: source, sensor_id, ts, raw.

    A count cell is listed when it is not NULL and does not parse; a
    negative count parses and is not listed. An accuracy cell is listed when
    it is not NULL and parses to NULL, negative values included. Only the
    latest version of each sensor-day counts. The clean tables are not
    changed.
    """
    counts = _bad_cells(raw_counts, ["data", "chiave"], "data", COUNT_HOUR_PATTERN, parse_count, "counts")
    accuracy = _bad_cells(raw_accuracy, ["data_2", "chiave"], "data_2", ACCURACY_HOUR_PATTERN,
                          parse_accuracy, "accuracy")
    return counts.unionByName(accuracy)
