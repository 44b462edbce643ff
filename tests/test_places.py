"""Neighbouring sensors: jobs against their reference SQL, searches against comparing all pairs."""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from flowwatch.operators.components import connected
from flowwatch.operators.nearest import nearest
from flowwatch.plans import network, places
from flowwatch.sources import exports
from tests.compare import assert_same_result

T0 = dt.datetime(2025, 1, 1)
CASES = [
    (places.neighbour_alerts, places.NEIGHBOUR_ALERTS_SQL, ["sensor_id", "ts"]),
    (places.stratified_sensors, places.STRATIFIED_SQL, ["place"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql, key):
    assert_same_result(job(spark, sf_dir), duck.sql(sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_result(job(spark, odd_dir), duck_odd.sql(sql), key)


def km(a, b):
    turn = math.sin(math.radians(b[2] - a[2]) / 2) ** 2 + math.cos(math.radians(a[2])) * math.cos(
        math.radians(b[2])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(turn))


@pytest.fixture(scope="module")
def sensors():
    """A dense centre, a few places shared by several sensors, some far away and some without a position."""
    rng = random.Random(7)
    rows = [(i, 11.34 + rng.gauss(0, 0.01), 44.49 + rng.gauss(0, 0.01)) for i in range(60)]
    rows += [(100 + i, 11.3, 44.5) for i in range(8)] + [(200, 179.99, 10.0), (201, -179.99, 10.0), (202, 0.0, 90.0)]
    return rows + [(300, None, 44.0), (301, 11.0, None)]


def all_pairs(sensors, k, within=math.inf):
    placed = [s for s in sensors if None not in s]
    return {a[0]: [i for d, i in sorted((km(a, b), b[0]) for b in placed if b is not a)[:k] if d <= within] for a in placed}


@pytest.mark.parametrize("k,within", [(5, None), (3, 0.5), (100, None)])
def test_nearest_equals_all_pairs(spark, sensors, k, within):
    found = {}
    df = spark.createDataFrame(sensors, "sensor_id long, lon double, lat double")
    for row in nearest(df, k, within).orderBy("sensor_id", "rank").collect():
        found.setdefault(row.sensor_id, []).append(row.neighbour)
    assert found == {sensor: own for sensor, own in all_pairs(sensors, k, within or math.inf).items() if own}


def roots(nodes, links):
    """Smallest node of each component, by relabelling until nothing changes."""
    root = {node: node for node in nodes}
    while True:
        new = dict(root)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == root:
            return root
        root = new


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(50)] + [(3, 3)]
    nodes = {node for a, b in links if a != b for node in (a, b)}
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.root for row in found} == roots(nodes, [link for link in links if link[0] != link[1]]) and len(found) == len(nodes)


def test_incidents_equal_links_between_all_alerts(spark, sensors):
    rng = random.Random(4)
    ids = [s[0] for s in sensors]
    alerts = sorted({(rng.choice(ids), T0 + dt.timedelta(hours=rng.randint(0, 400))) for _ in range(900)})
    near = all_pairs(sensors, 3, 0.5)
    links = [(a, b) for a in alerts for b in alerts if abs(a[1] - b[1]) <= dt.timedelta(hours=3) and (
        a[0] == b[0] or b[0] in near.get(a[0], ()) or a[0] in near.get(b[0], ()))]
    groups = {}
    for alert, root in roots(alerts, links).items():
        groups.setdefault(root, []).append(alert)
    expected = set()
    for group in groups.values():
        start = min(ts for _, ts in group)
        expected.add((min(s for s, ts in group if ts == start), start, max(ts for _, ts in group),
                      tuple(sorted({s for s, _ in group})), len(group), -2.0 * len(group)))
    df = spark.createDataFrame([(s, ts, 3.0, 5.0) for s, ts in alerts], "sensor_id long, ts timestamp_ntz, flow double, expected double")
    found = places.incidents(df, spark.createDataFrame(sensors, "sensor_id long, lon double, lat double")).collect()
    assert {(r.sensor_id, r.start_ts, r.end_ts, tuple(r.sensors), r.n_alerts, r.excess) for r in found} == expected
    assert max(len(r.sensors) for r in found) > 3


def test_all_alerts_are_in_one_incident(spark, sf_dir):
    found = places.city_incidents(spark, sf_dir).selectExpr("sum(n_alerts)", "count(distinct sensor_id, start_ts)", "count(*)").first()
    assert found[0] == network.network_alerts(spark, sf_dir).count() and found[1] == found[2]


def test_a_local_fault_stands_out_and_a_city_wide_change_does_not(spark):
    """Four sensors share their ups and downs; one of them alone loses its traffic for an hour."""
    rng = random.Random(2)
    start = dt.datetime(2025, 9, 1)
    rows = []
    for h in range(24 * 40):
        shared = rng.gauss(0, 10) + (80 if h == 900 else 0)
        rows += [(s, start + dt.timedelta(hours=h), 100 + shared + rng.gauss(0, 1) - (60 if (s, h) == (2, 800) else 0), 100.0, 5.0)
                 for s in range(4)]
    hours = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, flow double, expected double, mad double")
    pairs = spark.createDataFrame([(a, b) for a in range(4) for b in range(4) if a != b], "sensor_id long, neighbour long")
    found = places.local_departures(hours, pairs).collect()
    assert [(r.sensor_id, r.ts) for r in found] == [(2, start + dt.timedelta(hours=800))]


def test_packed_hours_are_the_same_after_unpacking():
    rows = pd.DataFrame({"sensor_id": [1, 1, 2, 1], "ts": pd.to_datetime(["2025-01-01 05:00", "2025-01-01 04:00", "1969-12-31 00:00", "2025-03-01 00:00"]),
                         "flow": [1.5, 0.1, 3.0, -2.0], "expected": [1.0, 1.0, 7.25, 1e300], "mad": [0.0, 0.3, 1.0, 2.0]})
    (packed,) = places.packed_hours([rows.copy()])
    for sensor, part in rows.groupby("sensor_id"):
        expected = part.assign(ts=part["ts"].to_numpy("datetime64[s]").astype("int64"))[places.HOUR_COLUMNS].to_numpy("float64")
        assert (places.unpacked_hours(packed.set_index("sensor_id").loc[sensor, "hours"]) == expected).all()


def test_first_position_is_that_of_the_latest_versions(spark):
    """The first day lost its position in a correction, so the next one that has any counts; an unplaced sensor stays."""
    day = dt.datetime(2025, 3, 1)
    rows = [("2025-03-01", 1, day, 11.0, 44.0), ("2025-03-01", 1, day + dt.timedelta(days=5), None, 44.1),
            ("2025-03-02", 1, day, 11.2, 44.2), ("2025-03-03", 1, day, 11.3, 44.3), ("2025-03-01", 2, day, None, None)]
    landed = spark.createDataFrame(rows, "data string, chiave long, loaded_at timestamp_ntz, longitudine double, latitudine double")
    assert sorted(map(tuple, exports.first_positions(landed).collect())) == [(1, 11.2, 44.1), (2, None, None)]
