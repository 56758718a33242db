"""DuckDB SQL reference implementations of the weather queries."""

from feedops.queries.shared_sql import (
    RESPONSE_HOURS_CTES,
    USERS_CTES,
    finite_or_null,
    tokyo_day,
    utc_time,
    valid_at,
)

_TEMPERATURE = finite_or_null("temperature_2m")
_RAIN = finite_or_null("rain")

# Round the mean from its shortest decimal representation, so halfway values round correctly.
_TEMPERATURES = f"""
    min({_TEMPERATURE}) AS temp_min, max({_TEMPERATURE}) AS temp_max,
    round(avg({_TEMPERATURE})::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS temp_avg"""

_DAILY = f"""
daily AS (
    SELECT {tokyo_day("timestamp")} AS date, location, {_TEMPERATURES} FROM weather GROUP BY ALL)"""

_REPLAY = f"""{RESPONSE_HOURS_CTES},
offers AS (
    SELECT *, row_number() OVER (PARTITION BY timestamp, location ORDER BY fetched_at, response_id)
                  AS turn
    FROM response_hours),
replay AS (
    SELECT timestamp, location, 0::BIGINT AS turn, NULL::BIGINT AS response_id,
           CASE WHEN weather.location IS NULL THEN 'absent' ELSE 'stored' END AS outcome,
           temperature_2m, rain
    FROM weather FULL JOIN (SELECT DISTINCT timestamp, location FROM offers)
        USING (timestamp, location)
    UNION ALL
    SELECT o.timestamp, o.location, o.turn, o.response_id,
           CASE WHEN h.outcome = 'absent' THEN 'inserted'
                WHEN {finite_or_null("h.temperature_2m")} <> o.temperature_2m
                     AND {finite_or_null("h.rain")} <> o.rain THEN 'updated'
                WHEN {finite_or_null("h.temperature_2m")} IS NOT DISTINCT FROM o.temperature_2m
                     AND {finite_or_null("h.rain")} IS NOT DISTINCT FROM o.rain THEN 'unchanged'
                ELSE 'blocked' END AS verdict,
           CASE WHEN verdict IN ('inserted', 'updated') THEN o.temperature_2m
                ELSE h.temperature_2m END,
           CASE WHEN verdict IN ('inserted', 'updated') THEN o.rain ELSE h.rain END
    FROM replay h JOIN offers o
      ON o.timestamp = h.timestamp AND o.location = h.location AND o.turn = h.turn + 1)"""

INGEST_WEATHER = f"""
WITH RECURSIVE {_REPLAY}
SELECT timestamp, location, temperature_2m, rain FROM replay
QUALIFY turn = max(turn) OVER (PARTITION BY timestamp, location)"""

WEATHER_MERGE_METRICS = f"""
WITH RECURSIVE {_REPLAY}
SELECT response_id, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'blocked') AS blocked
FROM well_formed LEFT JOIN replay USING (response_id) GROUP BY response_id"""

DAILY_WEATHER = f"""
SELECT {tokyo_day("timestamp")} AS date, location, temperature_2m AS "temp", rain FROM weather"""

DAILY_STATS = f"""
WITH {USERS_CTES}, {_DAILY}
SELECT daily.*, user_count FROM daily
LEFT JOIN (SELECT location, count(*) AS user_count FROM current_users GROUP BY ALL) USING (location)
WHERE date = DATE '2024-01-15'"""

DAILY_STATS_BACKFILL = f"""
WITH {USERS_CTES}, {_DAILY}
SELECT daily.*, nullif(count(id), 0) AS user_count
FROM daily LEFT JOIN versions
  ON daily.location = versions.location AND {valid_at(utc_time("date", 15))}
GROUP BY ALL"""

STREAM_WEATHER_DAILY_STATS = f"""
WITH {RESPONSE_HOURS_CTES}
SELECT {tokyo_day("timestamp")} AS date, location, count(*) AS hours, {_TEMPERATURES},
       sum(rain) AS rain_sum
FROM (SELECT DISTINCT ON (timestamp, location) * FROM response_hours
      ORDER BY fetched_at DESC, response_id DESC)
GROUP BY ALL"""

WEATHER_UPSERT_ANY_CHANGE = f"""
WITH {RESPONSE_HOURS_CTES},
offered AS (
    SELECT DISTINCT ON (timestamp, location) timestamp, location, [temperature_2m, rain] AS offer
    FROM response_hours ORDER BY fetched_at DESC, response_id DESC),
kept AS (SELECT timestamp, location, [{_TEMPERATURE}, {_RAIN}] AS held FROM weather)
SELECT timestamp, location, coalesce(offer, held)[1] AS temperature_2m,
       coalesce(offer, held)[2] AS rain,
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN coalesce(offer, held) IS DISTINCT FROM held THEN 'updated'
            ELSE 'kept' END AS action
FROM kept FULL JOIN offered USING (timestamp, location)"""

WEATHER_HOURLY_ROWS = f"WITH {RESPONSE_HOURS_CTES} SELECT * FROM response_hours"

_IS_NEAR = "abs(lat - latitude) < 0.1 AND abs(lon - longitude) < 0.1"

WEATHER_RESPONSE_AUDIT = f"""
WITH {RESPONSE_HOURS_CTES},
suggestions AS (
    SELECT DISTINCT ON (response_id) response_id, name AS nearest_location
    FROM weather_responses JOIN locations ON {_IS_NEAR}
    ORDER BY pow(lat - latitude, 2) + pow(lon - longitude, 2), name)
SELECT response_id, location,
       CASE WHEN response_id NOT IN (SELECT response_id FROM well_formed) THEN 'malformed'
            WHEN name IS NULL THEN 'unknown_location'
            WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'no_coordinates'
            WHEN {_IS_NEAR} THEN 'ok' ELSE 'misplaced' END AS status,
       nearest_location
FROM weather_responses LEFT JOIN locations ON name = location
LEFT JOIN suggestions USING (response_id)"""

WEATHER_FORECAST_ERROR = f"""
WITH {RESPONSE_HOURS_CTES},
actuals AS (
    SELECT DISTINCT ON (timestamp, location) timestamp, location, temperature_2m::DOUBLE AS actual
    FROM response_hours WHERE timestamp <= fetched_at AND temperature_2m IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC),
misses AS (
    SELECT ceil((epoch_us(timestamp) - epoch_us(fetched_at)) / 3600e6)::BIGINT AS lead_hours,
           temperature_2m - actual AS miss
    FROM response_hours JOIN actuals USING (timestamp, location)
    WHERE timestamp > fetched_at AND temperature_2m IS NOT NULL)
SELECT lead_hours, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY ALL"""

WEATHER_GAPS = """
WITH expected AS (
    SELECT name AS location, n,
           to_timestamp(epoch(TIMESTAMPTZ '2024-01-01 15:00:00Z') + n * 3600) AS timestamp
    FROM (SELECT name, unnest(range(14 * 24)) AS n FROM locations)),
missing AS (
    SELECT *, n - row_number() OVER (PARTITION BY location ORDER BY n) AS run
    FROM expected
    ANTI JOIN (FROM weather WHERE isfinite(temperature_2m)) USING (location, timestamp))
SELECT location, min(timestamp) AS gap_start, max(timestamp) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours
FROM missing GROUP BY location, run"""

WEATHER_GAP_FILL = """
WITH readings AS (
    SELECT location, timestamp, epoch(timestamp) AS t0, temperature_2m::DOUBLE AS v0,
           lead(epoch(timestamp)) OVER series AS t1, lead(temperature_2m::DOUBLE) OVER series AS v1
    FROM weather WHERE isfinite(temperature_2m)
    WINDOW series AS (PARTITION BY location ORDER BY timestamp))
SELECT location, timestamp, round(v0, 4) AS temperature, false AS filled FROM readings
UNION ALL
SELECT location, to_timestamp(t), round(v0 + (v1 - v0) * (t - t0) / (t1 - t0), 4), true
FROM (SELECT *, (floor(t0 / 3600) + unnest(range(8))) * 3600 AS t FROM readings)
WHERE t1 - t0 <= 6 * 3600 AND t0 < t AND t < t1"""

WEATHER_ROLLING_DAY = f"""
SELECT location, timestamp, count(*) OVER past AS hours, min({_TEMPERATURE}) OVER past AS temp_min,
       max({_TEMPERATURE}) OVER past AS temp_max, avg({_TEMPERATURE}) OVER past AS temp_avg,
       sum({_RAIN}) OVER past AS rain_sum
FROM weather
WINDOW past AS (
    PARTITION BY location ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

WEATHER_RAIN_SPELLS = f"""
WITH marked AS (
    SELECT *, (lag({_RAIN}) OVER series > 0
               AND epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER series <= 3600e6) IS NOT TRUE
                  AS opens
    FROM weather WINDOW series AS (PARTITION BY location ORDER BY timestamp)),
runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY timestamp) AS run FROM marked)
SELECT location, min(timestamp) AS first_hour, max(timestamp) AS last_hour, count(*) AS hours,
       sum(rain) AS rain_total, max(rain) AS rain_peak
FROM runs WHERE {_RAIN} > 0 GROUP BY location, run"""

WEATHER_OUTLIERS = """
SELECT location, timestamp, temperature_2m, median(temperature_2m::DOUBLE) OVER peers AS usual,
       temperature_2m - usual AS deviation
FROM weather WHERE isfinite(temperature_2m)
WINDOW peers AS (PARTITION BY location, hour(timezone('UTC', timestamp)))
QUALIFY count(*) OVER peers >= 5 AND abs(deviation) > 10"""

USERS_RAIN_EXPOSURE = f"""
WITH {USERS_CTES}
SELECT id, count(*) AS hours, count(*) FILTER (rain > 0) AS wet_hours,
       count(DISTINCT w.location) AS places, sum(rain) AS rain_total
FROM versions v JOIN weather w ON v.location = w.location AND {valid_at("w.timestamp")}
WHERE isfinite(rain) GROUP BY id"""

FORECAST_TARGETS = """
SELECT w.location, w.timestamp, w.temperature_2m AS actual, earlier.temperature_2m AS baseline
FROM weather w JOIN weather earlier
  ON earlier.location = w.location AND earlier.timestamp = w.timestamp - INTERVAL 3 HOUR
WHERE w.timestamp >= TIMESTAMPTZ '2024-01-12 00:00:00Z'
  AND isfinite(w.temperature_2m) AND isfinite(earlier.temperature_2m)"""
