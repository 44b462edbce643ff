"""Labelled anomaly injection for evaluating detectors without real labels.

Segments are drawn without a sequential loop. Each sensor's timeline is cut
into fixed slots as long as the longest segment; a slot draws one kind,
duration, start offset, intensity and priority from a seeded hash of
(sensor, slot), so every draw is reproducible and independent of
partitioning. A segment lies inside its slot, which makes segments disjoint
by construction. A slot is eligible when the whole segment covers
consecutive reliable hours. Each kind then takes its share of ``n`` from
its own eligible slots by priority, so long kinds, which fail the
reliability check more often, keep their weight.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.functions.calendar import wall_clock

# Anomaly kinds: weight, shortest and longest duration in hours.
KINDS = {
    "spike": (0.30, 1, 1),
    "drop": (0.30, 1, 1),
    "zero_plateau": (0.20, 3, 8),
    "shift": (0.20, 3, 12),
}

SLOT_HOURS = max(hi for _, _, hi in KINDS.values())
_MASK = (1 << 53) - 1


def _uniform(seed: int, tag: str, *cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a hash of the seed, a tag and columns."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 53))


def _hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 on the wall clock, independent of the session zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def kind_quotas(n: int, kinds=KINDS) -> dict[str, int]:
    """Splits ``n`` over the kinds by weight, largest remainders first."""
    total = sum(w for w, _, _ in kinds.values())
    raw = {k: n * w / total for k, (w, _, _) in kinds.items()}
    quotas = {k: int(v) for k, v in raw.items()}
    rest = n - sum(quotas.values())
    for k in sorted(raw, key=lambda k: (quotas[k] - raw[k], k))[:rest]:
        quotas[k] += 1
    return quotas


def _intensity(kind: Column, u: Column) -> Column:
    return (
        F.when(kind == "spike", 1.0 * (1.0 + 0.5 * u))
        .when(kind == "drop", F.least(0.1 * (0.5 + u), F.lit(0.3)))
        .when(kind == "shift", 0.5 * (1.0 + 0.5 * u))
        .otherwise(F.lit(0.0))
    )


def sample_segments(master: DataFrame, n: int = 100, seed: int = settings.SEED,
                    window_start: _dt.datetime = settings.TEST_START,
                    window_end: _dt.datetime | None = None, kinds=KINDS) -> DataFrame:
    """Up to ``n`` disjoint, wholly reliable runs of hours, each with a kind and intensity.

    The window limits only the start hour (inclusive at both ends).
    Columns: sensor_id, start_ts, duration_hours, kind, intensity.
    """
    # Each sensor's slots begin at an hour of their own, so that segments can start at any hour.
    shift = F.floor(_uniform(seed, "shift", F.col("sensor_id")) * SLOT_HOURS).cast("long")
    good = master.where(F.col("is_reliable") & (F.col("ts") >= wall_clock(window_start))).select(
        "sensor_id", "ts", (_hour_index(F.col("ts")) + shift).alias("_h"))
    w = Window.partitionBy("sensor_id").orderBy("_h")
    islands = good.withColumn("_island", F.col("_h") - F.row_number().over(w))
    islands = islands.withColumn(
        "_island_end", F.max("_h").over(Window.partitionBy("sensor_id", "_island")))
    slots = islands.select("sensor_id", (F.floor(F.col("_h") / SLOT_HOURS)).alias("_slot")).distinct()

    total = sum(wt for wt, _, _ in kinds.values())
    u_kind = _uniform(seed, "kind", F.col("sensor_id"), F.col("_slot"))
    kind = None
    edge = 0.0
    for name, (wt, _, _) in kinds.items():
        edge += wt / total
        kind = (F.when(u_kind < edge, F.lit(name)) if kind is None else kind.when(u_kind < edge, F.lit(name)))
    kind = kind.otherwise(F.lit(list(kinds)[-1]))
    slots = slots.withColumn("kind", kind)
    lo = F.lit(None).cast("int")
    hi = F.lit(None).cast("int")
    for name, (_, a, b) in kinds.items():
        lo = F.when(F.col("kind") == name, F.lit(a)).otherwise(lo)
        hi = F.when(F.col("kind") == name, F.lit(b)).otherwise(hi)
    u_dur = _uniform(seed, "duration", F.col("sensor_id"), F.col("_slot"))
    slots = slots.withColumn("duration_hours", (lo + F.floor(u_dur * (hi - lo + 1))).cast("int"))
    u_off = _uniform(seed, "offset", F.col("sensor_id"), F.col("_slot"))
    slots = slots.withColumns({
        "_start": F.col("_slot") * SLOT_HOURS
        + F.floor(u_off * (SLOT_HOURS - F.col("duration_hours") + 1)).cast("long"),
        "intensity": _intensity(F.col("kind"), _uniform(seed, "intensity", F.col("sensor_id"), F.col("_slot"))),
        "_priority": _uniform(seed, "priority", F.col("sensor_id"), F.col("_slot")),
    })
    starts = islands.select("sensor_id", F.col("_h").alias("_start"), F.col("ts").alias("start_ts"),
                            "_island_end")
    eligible = slots.join(starts, ["sensor_id", "_start"]).where(
        F.col("_start") + F.col("duration_hours") - 1 <= F.col("_island_end"))
    if window_end is not None:
        eligible = eligible.where(F.col("start_ts") <= wall_clock(window_end))
    picked = None
    for name, quota in kind_quotas(n, kinds).items():
        if quota == 0:
            continue
        # A bounded top-k per kind: partial top-k per task, merged on the driver side of the plan.
        part = eligible.where(F.col("kind") == name).orderBy("_priority", "sensor_id", "_start").limit(quota)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return eligible.limit(0).select("sensor_id", "start_ts", "duration_hours", "kind", "intensity")
    return picked.select("sensor_id", "start_ts", "duration_hours", "kind", "intensity")


def expand_truth(segments: DataFrame) -> DataFrame:
    """One labelled row per hour of each segment: sensor_id, ts, kind, intensity, duration_hours."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("duration_hours") - 1)).alias("_i")
    rows = segments.where(F.col("duration_hours") >= 1).select("*", offsets)
    return rows.select(
        "sensor_id",
        (F.col("start_ts") + F.make_dt_interval(hours=F.col("_i"))).alias("ts"),
        "kind", F.col("intensity").cast("double").alias("intensity"),
        F.col("duration_hours").cast("int").alias("duration_hours"),
    )


def injected_value(value: Column, kind: Column, intensity: Column) -> Column:
    """The perturbed value before rounding; negative results become 0.

    A NULL value stays NULL except under a zero plateau. ``greatest`` is not
    used for the clamp because it would turn NULL into 0.
    """
    raw = (
        F.when(kind.isin("spike", "shift"), value * (F.lit(1.0) + intensity))
        .when(kind == "drop", value * intensity)
        .when(kind == "zero_plateau", F.lit(0.0))
    )
    return F.when(raw < 0, F.lit(0.0)).otherwise(raw)


def inject_anomalies(master: DataFrame, truth: DataFrame) -> DataFrame:
    """Master rows with flow_injected, injected_raw and kind for the labelled hours.

    ``flow_injected`` is rounded half to even to a whole count; rows without
    a label keep their flow and have a NULL ``injected_raw``. Lags and
    rolling features are not recomputed. All master columns are kept.
    """
    labels = truth.select("sensor_id", "ts", "kind", "intensity")
    joined = master.join(labels, ["sensor_id", "ts"], "left")
    raw = injected_value(F.col("flow"), F.col("kind"), F.col("intensity"))
    return joined.withColumns({
        "injected_raw": F.when(F.col("kind").isNotNull(), raw),
        "flow_injected": F.when(F.col("kind").isNotNull(), F.bround(raw, 0)).otherwise(F.col("flow")),
    }).drop("intensity")


def anomaly_records(injected: DataFrame, segments: DataFrame) -> DataFrame:
    """Each segment with the original and unrounded injected values of its hours, in order.

    A segment spans at most one slot of hours, so its lists are short.
    """
    per_hour = segments.select(
        "sensor_id", "start_ts", "duration_hours", "kind", "intensity",
        F.explode(F.sequence(F.lit(0), F.col("duration_hours") - 1)).alias("_i"),
    ).withColumn("ts", F.col("start_ts") + F.make_dt_interval(hours=F.col("_i")))
    values = injected.select("sensor_id", "ts", "flow", "injected_raw")
    per_hour = per_hour.join(values, ["sensor_id", "ts"], "left")
    return per_hour.groupBy("sensor_id", "start_ts", "duration_hours", "kind", "intensity").agg(
        F.array_sort(F.collect_list(F.struct("_i", "flow", "injected_raw"))).alias("_v")
    ).select("sensor_id", "start_ts", "duration_hours", "kind", "intensity",
             F.transform("_v", lambda x: x["flow"]).alias("original"),
             F.transform("_v", lambda x: x["injected_raw"]).alias("injected"))
