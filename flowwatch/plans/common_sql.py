"""Reference SQL for DuckDB: the clean tables and the master panel.

These statements restate in SQL what the Spark jobs compute, over views
named after the landed tables. Tests run both and compare the results. They
are written independently of the Spark plans, so a shared mistake is
unlikely.
"""

# The 24 hour columns of the two exports, in hour order.
COUNT_HOURS = ", ".join(f"h{h:02d}" for h in range(24))
ACCURACY_HOURS = ", ".join(f"acc_h{h:02d}" for h in range(24))

NUMBER_REGEX = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def parse_number_sql(text: str) -> str:
    """SQL for a text cell read as a finite number, else NULL."""
    t = f"trim({text})"
    return (f"CASE WHEN regexp_full_match({t}, '{NUMBER_REGEX}') "
            f"AND abs(TRY_CAST({t} AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST({t} AS DOUBLE) END")


def parse_accuracy_sql(text: str) -> str:
    """SQL for an accuracy cell: blanks and a trailing '%' removed, negatives NULL."""
    stripped = f"regexp_replace(regexp_replace({text}, '\\s+', '', 'g'), '%$', '')"
    value = parse_number_sql(stripped)
    return f"CASE WHEN ({value}) >= 0 THEN ({value}) END"


COUNT_CELLS_CTE = f"""
counts_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY data, chiave ORDER BY loaded_at DESC) AS rn
        FROM loop_counts) WHERE rn = 1
),
count_cells AS (
    SELECT chiave AS sensor_id, id_uni AS station_id, CAST(data AS DATE) AS day,
           CAST(data AS DATE) + to_hours(CAST(substr(slot, 2, 2) AS INTEGER)) AS ts,
           raw, nome_via AS street, direzione AS direction, longitudine AS lon, latitudine AS lat
    FROM counts_latest UNPIVOT INCLUDE NULLS (raw FOR slot IN ({COUNT_HOURS}))
),
flows AS (
    SELECT sensor_id, station_id, day, ts, {parse_number_sql("raw")} AS flow,
           street, direction, lon, lat
    FROM count_cells
)"""

ACCURACY_CELLS_CTE = f"""
accuracy_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY data_2, chiave ORDER BY loaded_at DESC) AS rn
        FROM loop_accuracy) WHERE rn = 1
),
accuracy_cells AS (
    SELECT chiave AS sensor_id,
           CAST(data_2 AS DATE) + to_hours(CAST(substr(slot, 6, 2) AS INTEGER)) AS ts, raw
    FROM accuracy_latest UNPIVOT INCLUDE NULLS (raw FOR slot IN ({ACCURACY_HOURS}))
),
accuracy AS (
    SELECT sensor_id, ts, {parse_accuracy_sql("raw")} AS accuracy FROM accuracy_cells
)"""

WEATHER_CTE = """
weather_elements AS (
    SELECT request_id, fetched_at,
           unnest(hourly.time) AS t,
           unnest(hourly.temperature_2m) AS temperature_2m,
           unnest(hourly.precipitation) AS precipitation,
           unnest(hourly.rain) AS rain,
           unnest(hourly.snowfall) AS snowfall,
           unnest(hourly.wind_speed_10m) AS wind_speed_10m,
           unnest(hourly.weather_code) AS weather_code
    FROM weather_payloads
),
weather AS (
    SELECT ts, temperature_2m, precipitation, rain, snowfall, wind_speed_10m,
           CAST(weather_code AS INTEGER) AS weather_code
    FROM (
        SELECT *, strptime(t, '%Y-%m-%dT%H:%M') AS ts,
               row_number() OVER (PARTITION BY strptime(t, '%Y-%m-%dT%H:%M')
                                  ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM weather_elements WHERE t IS NOT NULL)
    WHERE rn = 1
)"""

TOP_SENSORS_CTE = """
top_sensors AS (
    SELECT row_number() OVER (ORDER BY n_reliable DESC, sensor_id) AS rank, sensor_id, n_reliable
    FROM (
        SELECT c.sensor_id, CAST(coalesce(r.n, 0) AS BIGINT) AS n_reliable
        FROM (SELECT DISTINCT chiave AS sensor_id FROM loop_counts) c
        LEFT JOIN (SELECT sensor_id, count(*) AS n FROM accuracy WHERE accuracy >= 80 GROUP BY sensor_id) r
        USING (sensor_id)
        ORDER BY n_reliable DESC, sensor_id
        LIMIT 18)
)"""

MASTER_CTE = """
holidays AS (
    SELECT day,
           bool_or(scope = 'national') AS is_national_holiday,
           min(CASE WHEN scope = 'national' THEN name END) AS holiday_name,
           bool_or(scope = 'local') AS is_local_holiday
    FROM holiday_calendar GROUP BY day
),
master_base AS (
    SELECT f.sensor_id, f.ts, f.day, f.station_id, f.street, f.direction, f.lon, f.lat, f.flow,
           a.accuracy, w.temperature_2m, w.precipitation, w.rain, w.snowfall, w.wind_speed_10m,
           w.weather_code,
           CAST(hour(f.ts) AS INTEGER) AS hour, CAST(isodow(f.ts) - 1 AS INTEGER) AS dow,
           CAST(month(f.ts) AS INTEGER) AS month, dayname(f.ts) AS day_name,
           isodow(f.ts) >= 6 AS is_weekend,
           coalesce(h.is_national_holiday, false) AS is_national_holiday, h.holiday_name,
           coalesce(h.is_local_holiday, false) AS is_local_holiday
    FROM flows f
    LEFT JOIN accuracy a ON a.sensor_id = f.sensor_id AND a.ts = f.ts
    LEFT JOIN weather w ON w.ts = f.ts
    LEFT JOIN holidays h ON h.day = f.day
    WHERE f.sensor_id IN (SELECT sensor_id FROM top_sensors)
),
master AS (
    SELECT sensor_id, ts, day, station_id, street, direction, lon, lat, flow, accuracy,
           temperature_2m, precipitation, rain, snowfall, wind_speed_10m, weather_code,
           hour, dow, month, day_name, is_weekend, is_national_holiday, holiday_name, is_local_holiday,
           CASE WHEN is_national_holiday OR is_local_holiday THEN 'holiday'
                WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_type,
           lag(flow, 1) OVER w AS lag_1h,
           lag(flow, 24) OVER w AS lag_24h,
           lag(flow, 168) OVER w AS lag_168h,
           avg(flow) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24h,
           stddev_samp(flow) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24h,
           coalesce(accuracy >= 80, false) AS is_reliable,
           coalesce(accuracy >= 50, false) AS is_usable
    FROM master_base
    WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given common table expressions."""
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


MASTER_WITH = with_ctes(COUNT_CELLS_CTE, ACCURACY_CELLS_CTE, WEATHER_CTE, TOP_SENSORS_CTE, MASTER_CTE)
