"""Jobs that compare sensors with those around them.

A sensor whose traffic departs from that of its neighbours points to a local
disruption; unusual hours of neighbouring sensors that follow each other are
one incident. Neighbours are found through a grid, so the number of sensors
compared grows with the city and not with its square.
"""

from __future__ import annotations

import datetime as _dt
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch import settings
from flowwatch.operators.components import connected
from flowwatch.operators.detectors import MAD_SCALE
from flowwatch.operators.episodes import numbered_episodes
from flowwatch.operators.nearest import nearest
from flowwatch.plans import network, tables
from flowwatch.plans.common_sql import ACCURACY_CELLS_CTE, COUNT_CELLS_CTE, with_ctes
from flowwatch.plans.network import TYPICAL_DAY_CTE
from flowwatch.session import work_dir
from flowwatch.sources import exports, store

#: Neighbours that tell what traffic to expect.
NEIGHBOURS = 5
#: Sensors of one incident: at most so far apart, and one among so many nearest of the other.
INCIDENT_KM, INCIDENT_NEIGHBOURS = 0.5, 3


def sensor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First known position of each sensor, stored once."""
    counts = tables.raw(spark, data_dir, "loop_counts")
    with store.sized_tasks(counts):
        return store.materialize(spark, work_dir(spark, "sensor_positions", store.input_signature(counts)),
                                 lambda: exports.first_positions(counts))


HOUR_COLUMNS = ["ts", "flow", "expected", "mad"]


def packed_hours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gathers a sensor's rows of each batch into one compressed text of bytes, which takes little room on its way.

    Times become steps, and the first bytes of all numbers come before the
    second ones, so that equal bytes lie beside each other.
    """
    for rows in batches:
        rows["ts"] = rows["ts"].to_numpy("datetime64[s]").astype("int64")
        packed = []
        for sensor, part in rows.groupby("sensor_id"):
            numbers = part[HOUR_COLUMNS].to_numpy("float64").T.copy()
            numbers[0] = np.diff(numbers[0], prepend=0.0)
            packed.append((sensor, zlib.compress(numbers.view("uint8").reshape(len(HOUR_COLUMNS), -1, 8).transpose(0, 2, 1).tobytes(), 1)))
        yield pd.DataFrame(packed, columns=["sensor_id", "hours"])


def unpacked_hours(packed: bytes) -> np.ndarray:
    """The rows behind a result of ``packed_hours``, with times in seconds."""
    planes = np.frombuffer(zlib.decompress(packed), "uint8").reshape(len(HOUR_COLUMNS), 8, -1)
    numbers = planes.transpose(0, 2, 1).copy().view("float64")[:, :, 0]
    numbers[0] = np.cumsum(numbers[0])
    return numbers.T


def local_departures(hours: DataFrame, neighbours: DataFrame, cut: float = settings.SEASONAL_CUT,
                     test_start: _dt.datetime = settings.TEST_START) -> DataFrame:
    """Hours in which a sensor departs from what its neighbours lead one to expect.

    hours: flow beside its typical value (``network.against_typical_day``).
    neighbours: ``sensor_id``, ``neighbour``. What the neighbours show at an
    hour is the median of their deviations. A line for each sensor, fitted to
    training hours, says how much of it the sensor shares; the rest is local.
    Each sensor is judged in one place, which holds its hours and those of
    its few neighbours.
    """
    packed = hours.where("sensor_id IS NOT NULL").select("sensor_id", *HOUR_COLUMNS).mapInPandas(
        packed_hours, "sensor_id bigint, hours binary")
    # Hours go to the sensor itself and to the few that have it as a neighbour.
    seen_by = neighbours.groupBy(F.col("neighbour").alias("sensor_id")).agg(F.collect_list("sensor_id").alias("others"))
    sent = packed.join(seen_by, "sensor_id", "left").withColumn(
        "of", F.explode(F.concat(F.array("sensor_id"), F.coalesce("others", F.array().cast("array<bigint>")))))
    train_end = int(np.datetime64(test_start, "s").astype("int64"))

    def judge(parts: pd.DataFrame) -> pd.DataFrame:
        of = parts["of"].iloc[0]
        hours = [unpacked_hours(part) for part in parts["hours"]]
        known = pd.DataFrame(np.concatenate(hours), columns=HOUR_COLUMNS).astype({"ts": "int64"})
        own = np.repeat((parts["sensor_id"] == of).to_numpy(), [len(part) for part in hours])
        spread = np.where(known["mad"] == 0, 1.0, MAD_SCALE * known["mad"])
        known["deviation"] = (known["flow"] - known["expected"]) / spread
        nearby = known[~own].groupby("ts")["deviation"].median().rename("nearby").reset_index()
        both = known[own].merge(nearby, on="ts")
        train = both[both["ts"] < train_end]
        shown = train["nearby"] - train["nearby"].mean()
        varied = train["nearby"].nunique() > 1
        slope = (shown * train["deviation"]).sum() / (shown**2).sum() if varied else 0.0
        # Without training hours the means are unknown, and so is every score.
        both["local_score"] = (both["deviation"] - train["deviation"].mean() - slope * (both["nearby"] - train["nearby"].mean())).abs()
        found = both[both["local_score"] > cut].drop(columns="mad")
        return found.assign(sensor_id=np.int64(of), ts=found["ts"].to_numpy("datetime64[s]"))

    return sent.groupBy("of").applyInPandas(
        judge, "sensor_id bigint, ts timestamp_ntz, flow double, expected double, deviation double, nearby double, local_score double")


def neighbour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local disruptions of every sensor of the city."""
    neighbours = nearest(sensor_positions(spark, data_dir), NEIGHBOURS)
    return local_departures(network.network_hours(spark, data_dir), neighbours)


POSITIONS_CTE = """
positions AS (
    SELECT sensor_id, arg_min(lon, ts) FILTER (lon IS NOT NULL) AS lon, arg_min(lat, ts) FILTER (lat IS NOT NULL) AS lat
    FROM flows GROUP BY sensor_id),
ranked AS (
    SELECT a.sensor_id, b.sensor_id AS neighbour,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS km,
           row_number() OVER (PARTITION BY a.sensor_id ORDER BY km, b.sensor_id) AS rank
    FROM positions a JOIN positions b ON a.sensor_id != b.sensor_id AND a.lon + a.lat + b.lon + b.lat IS NOT NULL)"""

NEIGHBOUR_ALERTS_SQL = with_ctes(COUNT_CELLS_CTE, ACCURACY_CELLS_CTE, TYPICAL_DAY_CTE, POSITIONS_CTE) + """,
deviations AS (
    SELECT sensor_id, ts, flow, expected, (flow - expected) / CASE WHEN mad = 0 THEN 1.0 ELSE 1.4826 * mad END AS deviation
    FROM hours JOIN spread USING (sensor_id, day_type, hour)),
near AS (
    SELECT r.sensor_id, d.ts, median(d.deviation) AS nearby
    FROM ranked r JOIN deviations d ON d.sensor_id = r.neighbour WHERE r.rank <= 5 GROUP BY ALL),
both_known AS (SELECT * FROM deviations JOIN near USING (sensor_id, ts)),
fitted AS (
    SELECT sensor_id, CASE WHEN min(nearby) = max(nearby) THEN 0 ELSE regr_slope(deviation, nearby) END AS b,
           avg(deviation) - b * avg(nearby) AS a
    FROM both_known WHERE ts < TIMESTAMP '2025-10-01' GROUP BY sensor_id)
SELECT sensor_id, ts, flow, expected, deviation, nearby, abs(deviation - a - b * nearby) AS local_score
FROM both_known JOIN fitted USING (sensor_id) WHERE local_score > 3.5"""


def incidents(alerts: DataFrame, positions: DataFrame, gap_hours: int = settings.EPISODE_GAP_HOURS,
              within_km: float = INCIDENT_KM, k: int = INCIDENT_NEIGHBOURS) -> DataFrame:
    """Gathers unusual hours of neighbouring sensors that follow each other into incidents.

    alerts: ``sensor_id``, ``ts``, ``flow``, ``expected``. Alerts are linked if
    they are at most ``gap_hours`` apart and come from one sensor or from
    neighbours. A sensor's own chains become episodes first. Two episodes hold
    linked alerts exactly if one starts at most ``gap_hours`` after the other
    ends, so only episodes are compared, by sensor and day.
    """
    episodes = numbered_episodes(alerts, gap_hours).groupBy("sensor_id", "episode").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_alerts"),
        F.sum(F.col("flow") - F.col("expected")).alias("excess")).withColumn("node", F.struct("start_ts", "sensor_id")).checkpoint()
    one_way = nearest(positions, k, within_km).select("sensor_id", "neighbour")
    near = one_way.union(one_way.select("neighbour", "sensor_id")).where("sensor_id < neighbour").distinct()
    reach = F.col("end_ts") + F.make_dt_interval(hours=F.lit(gap_hours))
    spans = episodes.select("sensor_id", "node", "start_ts", reach.alias("reach")).withColumn(
        "day", F.explode(F.sequence(F.to_date("start_ts"), F.to_date("reach"))))
    others = spans.toDF("neighbour", "b", "other_start", "other_reach", "day")
    later = F.greatest("start_ts", "other_start")
    links = spans.join(near, "sensor_id").join(others, ["neighbour", "day"]).where(
        (later <= F.least("reach", "other_reach")) & (F.to_date(later) == F.col("day"))).select(F.col("node").alias("a"), "b")
    roots = connected(links).withColumnRenamed("node", "of")
    return episodes.join(roots, F.col("node") == F.col("of"), "left").groupBy(F.coalesce("root", "node").alias("first")).agg(
        F.max("end_ts").alias("end_ts"), F.array_sort(F.collect_set("sensor_id")).alias("sensors"),
        F.sum("n_alerts").alias("n_alerts"), F.sum("excess").alias("excess")).select(
        "first.sensor_id", "first.start_ts", "end_ts", "sensors", "n_alerts", "excess")


def city_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each disruption of the city instead of one for each sensor and hour."""
    return incidents(network.network_alerts(spark, data_dir), sensor_positions(spark, data_dir))


def by_district(sensors: DataFrame, n: int, per_degree: int = 25) -> DataFrame:
    """Chooses ``n`` sensors in rounds: each district's best one, then each second best, and so on.

    sensors: ``sensor_id``, ``n_reliable``, ``lon``, ``lat``. Districts are
    squares of the map; sensors without a position form one more. Best means
    most reliable hours, then the lowest id.
    """
    best = [F.desc("n_reliable"), F.asc("sensor_id")]
    known = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    placed = sensors.select("sensor_id", "n_reliable", *[
        F.when(known, F.floor(F.col(axis) * per_degree)).alias(f"district_{name}") for axis, name in (("lon", "x"), ("lat", "y"))])
    rounds = placed.withColumn("round", F.row_number().over(Window.partitionBy("district_x", "district_y").orderBy(*best)))
    chosen = rounds.where(F.col("round") <= n).orderBy("round", *best).limit(n)
    # At most n rows remain, so a window without partitions is cheap here.
    return chosen.select(F.row_number().over(Window.orderBy("round", *best)).alias("place"), "sensor_id", "district_x", "district_y",
                         "n_reliable")


def stratified_sensors(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Sensors from all districts of the city, for models and reports that cover it evenly."""
    return by_district(tables.reliable_table(spark, data_dir).join(sensor_positions(spark, data_dir), "sensor_id", "left"), n)


STRATIFIED_SQL = with_ctes(COUNT_CELLS_CTE, ACCURACY_CELLS_CTE, POSITIONS_CTE) + """,
candidates AS (
    SELECT p.sensor_id, CAST(coalesce(n, 0) AS BIGINT) AS n_reliable,
           CASE WHEN lon + lat IS NOT NULL THEN CAST(floor(lon * 25) AS BIGINT) END AS district_x,
           CASE WHEN lon + lat IS NOT NULL THEN CAST(floor(lat * 25) AS BIGINT) END AS district_y
    FROM positions p LEFT JOIN (SELECT sensor_id, count(*) AS n FROM accuracy WHERE accuracy >= 80 GROUP BY sensor_id) USING (sensor_id)),
rounds AS (SELECT *, row_number() OVER (PARTITION BY district_x, district_y ORDER BY n_reliable DESC, sensor_id) AS round FROM candidates)
SELECT CAST(row_number() OVER (ORDER BY round, n_reliable DESC, sensor_id) AS INTEGER) AS place, sensor_id, district_x, district_y, n_reliable
FROM rounds QUALIFY place <= 50"""
