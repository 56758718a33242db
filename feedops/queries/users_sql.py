"""DuckDB SQL reference implementations of the user queries."""

from feedops.queries.shared_sql import (
    NEW_YEAR,
    NOW,
    USERS_CTES,
    tokyo_day,
    utc_time,
    valid_at,
)

_DETAILS = (
    "date_of_birth",
    "gender",
    "last_name",
    "first_name",
    "location",
    "news_category",
)
_TEXT_DETAILS = ", ".join(_DETAILS[1:])
_PROFILE = "generations, gender, location, news_category"
_DROP_COLUMNS = ("change_type", "id", "timestamp", *_DETAILS)
_AS_LANDED = ", ".join(f"nullif({name}, '') AS {name}" for name in _DROP_COLUMNS)

LANDED_USERS = f"""
users_cdc_raw AS (SELECT {_AS_LANDED}, dropped_at, line_no FROM main.users_cdc_raw), {USERS_CTES}"""

SETUP_LOCATIONS = "SELECT name, lat, lon FROM locations"

LOAD_DIMENSION_FILES = """
WITH cells AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')) AS row
    FROM dimension_lines WHERE line_no <> 1 AND trim(line, ' ') <> '')
SELECT file_name,
       CASE WHEN regexp_full_match(row[1], '[+-]?[0-9]+') THEN TRY_CAST(row[1] AS INT) END AS "no",
       row[2] AS kanji, row[3] AS alphabet
FROM cells"""

USERS_CDC_INGEST = f"SELECT {_AS_LANDED} FROM users_cdc_raw"

USERS_CDC_CLEAN = f"""
WITH {USERS_CTES}
SELECT change_type, id, moment AS timestamp, born AS date_of_birth, {_TEXT_DETAILS},
       dropped_at, line_no
FROM typed WHERE has_type"""

USERS_SCD1 = f"""
WITH {USERS_CTES}
SELECT id, moment AS timestamp, born AS date_of_birth, {_TEXT_DETAILS} FROM current_users"""

USERS_ANONYMIZED_SCD2 = f"""
WITH {USERS_CTES}
SELECT id, moment AS timestamp, {_PROFILE}, valid_from AS __START_AT, valid_to AS __END_AT
FROM versions"""

USERS_ANONYMIZED_AT_INGEST = f"""
WITH {USERS_CTES}
SELECT change_type, id, moment AS timestamp,
       CAST(floor((year(timezone('UTC', dropped_at)) - year(born)) / 10) * 10 AS BIGINT)
           AS generations,
       gender, location, news_category, dropped_at, line_no
FROM typed WHERE has_type"""

USERS_CDC_FLOW = f"""
WITH {LANDED_USERS},
lives AS (
    SELECT id, count(*) AS versions, min(valid_from) AS first_start,
           arg_max_null(valid_to, valid_from) AS last_end,
           arg_max_null(generations, valid_from) AS generations
    FROM versions GROUP BY id)
SELECT lives.*, last_name, first_name, location, news_category
FROM lives LEFT JOIN current_users USING (id)"""

STREAM_USERS_CHANGE_FEED = f"""
WITH {USERS_CTES},
states AS (
    SELECT d.id, d.dropped_at,
           arg_max_null(
               CASE WHEN change_type <> 'DELETE'
                    THEN struct_pack(moment, born, {_TEXT_DETAILS}) END,
               (moment, change_type = 'DELETE', v.dropped_at, line_no)) AS later
    FROM (SELECT DISTINCT id, dropped_at FROM valid) d
    JOIN valid v ON v.id = d.id AND v.dropped_at <= d.dropped_at
    GROUP BY ALL),
steps AS (SELECT *, lag(later) OVER (PARTITION BY id ORDER BY dropped_at) AS earlier FROM states)
SELECT dropped_at, id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       later.moment AS timestamp, later.location, later.news_category
FROM steps WHERE earlier IS DISTINCT FROM later"""

STREAM_USER_SEGMENTS = f"""
WITH {USERS_CTES}
SELECT location, news_category, count(*) AS user_count FROM current_users GROUP BY ALL"""

USERS_CDC_QUARANTINE = f"""
WITH {USERS_CTES}
SELECT {", ".join(_DROP_COLUMNS)}, dropped_at, line_no,
       CASE WHEN NOT has_type THEN 'bad_change_type' WHEN id IS NULL THEN 'missing_id'
            WHEN moment IS NULL THEN 'bad_timestamp' END AS reason
FROM typed WHERE reason IS NOT NULL"""

USERS_ERASURE = f"""
WITH {USERS_CTES},
gone AS (SELECT id FROM changes EXCEPT SELECT id FROM current_users),
marked AS (SELECT *, coalesce(id IN (FROM gone), false) AS erased FROM users_cdc_raw)
SELECT * REPLACE (
    CASE WHEN NOT erased THEN date_of_birth END AS date_of_birth,
    CASE WHEN NOT erased THEN last_name END AS last_name,
    CASE WHEN NOT erased THEN first_name END AS first_name)
FROM marked"""

USERS_LOG_COMPACTION = f"""
WITH {USERS_CTES}
SELECT change_type, id, moment AS timestamp,
       CASE WHEN change_type <> 'DELETE' THEN born END AS date_of_birth,
       {", ".join(f"CASE WHEN change_type <> 'DELETE' THEN {c} END AS {c}" for c in _DETAILS[1:])}
FROM changes
QUALIFY coalesce(lead(moment) OVER (PARTITION BY id ORDER BY moment) > {NEW_YEAR}, true)"""

USERS_QUALITY_METRICS = f"""
WITH {USERS_CTES},
checks AS (
    SELECT dropped_at, has_type AS valid_change_type, id IS NOT NULL AS id_present,
           moment IS NOT NULL AS readable_timestamp,
           date_of_birth IS NULL OR born IS NOT NULL AS readable_birth_date,
           location IS NULL OR location IN (SELECT name FROM locations) AS known_location
    FROM typed)
SELECT dropped_at, rule, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE dropped_at) INTO NAME rule VALUE passes)
GROUP BY ALL"""

USERS_SEQUENCE_ANOMALIES = f"""
WITH {USERS_CTES},
steps AS (
    SELECT *, lag(change_type, 1, 'DELETE') OVER (PARTITION BY id ORDER BY moment) <> 'DELETE'
                  AS was_live
    FROM changes)
SELECT id, moment AS timestamp,
       lower(change_type) || CASE WHEN was_live THEN '_on_live' ELSE '_on_absent' END AS anomaly
FROM steps WHERE was_live = (change_type = 'INSERT')
UNION ALL
SELECT id, moment, 'conflict'
FROM (SELECT DISTINCT id, moment, change_type, date_of_birth, {_TEXT_DETAILS} FROM valid)
GROUP BY id, moment HAVING count(*) > 1"""

USERS_LATE_CHANGES = f"""
WITH {USERS_CTES},
arrivals AS (
    SELECT dropped_at, epoch_us(dropped_at) - epoch_us(moment) AS delay,
           row_number() OVER (PARTITION BY id, moment ORDER BY dropped_at, line_no) > 1
               AS is_repeat,
           moment < max(moment) OVER (
               PARTITION BY id ORDER BY epoch_us(dropped_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_overtaken
    FROM valid)
SELECT dropped_at, count(*) AS valid_rows, count(*) FILTER (is_repeat) AS repeated,
       count(*) FILTER (is_overtaken) AS out_of_order,
       count(*) FILTER (delay > 86400e6) AS over_one_day,
       CAST(floor(max(delay) / 1e6) AS BIGINT) AS max_delay_seconds
FROM arrivals GROUP BY ALL"""

USERS_AS_OF = f"""
WITH {USERS_CTES}
SELECT id, {_PROFILE}, valid_from, valid_to FROM versions WHERE {valid_at(NEW_YEAR)}"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN a.{column} IS DISTINCT FROM b.{column} THEN '{name}' END"
    for name, column in zip(_DETAILS, ("born", *_DETAILS[1:]))
)

USERS_NET_CHANGES = f"""
WITH {USERS_CTES},
compared AS (
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'INSERT' WHEN b.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
               AS action,
           CASE WHEN a.id = b.id THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
    FROM (FROM versions WHERE {valid_at(NEW_YEAR)}) a FULL JOIN current_users b ON a.id = b.id)
SELECT * FROM compared
JOIN (SELECT id, max(moment) AS timestamp FROM changes GROUP BY id) USING (id)
WHERE changed_fields IS DISTINCT FROM ''"""

USERS_HISTORY_COMPACTED = f"""
WITH {USERS_CTES},
marked AS (
    SELECT *, (valid_from, {_PROFILE}) IS DISTINCT FROM
              lag((valid_to, {_PROFILE})) OVER (PARTITION BY id ORDER BY valid_from) AS opens
    FROM versions),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY valid_from) AS run FROM marked)
SELECT id, {_PROFILE}, min(valid_from) AS valid_from,
       arg_max_null(valid_to, moment) AS valid_to, count(*) AS versions
FROM runs GROUP BY id, {_PROFILE}, run"""

USERS_FIELD_CHANGES = f"WITH {USERS_CTES}" + " UNION ALL ".join(
    f"""
    SELECT id, moment AS changed_at, '{name}' AS field,
           lag({name}) OVER (PARTITION BY id ORDER BY moment) AS old_value, {name} AS new_value
    FROM changes
    QUALIFY change_type <> 'DELETE' AND old_value IS DISTINCT FROM new_value
        AND lag(change_type) OVER (PARTITION BY id ORDER BY moment) <> 'DELETE'"""
    for name in _DETAILS
)

USERS_LOCATION_MOVES = f"""
WITH {USERS_CTES},
flows AS (
    SELECT a.location AS from_location, b.location AS to_location, count(*) AS moves,
           count(DISTINCT a.id) AS users
    FROM versions a JOIN versions b ON a.id = b.id AND a.valid_to = b.valid_from
    WHERE a.location <> b.location GROUP BY ALL)
SELECT there.*, there.moves - coalesce(back.moves, 0) AS net_moves
FROM flows there LEFT JOIN flows back
  ON there.from_location = back.to_location AND there.to_location = back.from_location"""

USER_LOCATIONS = f"""
WITH {USERS_CTES}
SELECT location, count(*) - count(valid_to) AS user_count, user_count AS open_versions,
       count(valid_to) AS closed_versions
FROM versions GROUP BY location"""

PROFILE_QUERIES = f"""
WITH {USERS_CTES}
SELECT query, count(*) AS versions, count(DISTINCT id) AS users,
       count(*) - count(valid_to) AS current_users
FROM versions GROUP BY query"""

USERS_DAILY_COUNTS = f"""
WITH {USERS_CTES},
days AS (SELECT DATE '2023-10-17' + n::INT AS date FROM range(90) AS numbers(n))
SELECT date, location, count(*) AS user_count
FROM days JOIN versions ON {valid_at(utc_time("date", 15))} GROUP BY ALL"""

USERS_COUNTS_RESTATED = f"""
WITH {USERS_CTES},
midnights AS (
    SELECT {utc_time("DATE '2023-10-18' + n::INT")} AS as_of FROM range(90) AS numbers(n)),
states AS (
    SELECT as_of, id, NOT max((moment, change_type = 'DELETE'))[2] AS is_live,
           coalesce(NOT (max((moment, change_type = 'DELETE')) FILTER (dropped_at <= as_of))[2],
                    false)
               AS seemed_live
    FROM midnights JOIN valid ON moment <= as_of GROUP BY ALL)
SELECT as_of, count(*) FILTER (seemed_live) AS reported, count(*) FILTER (is_live) AS restated,
       count(*) FILTER (is_live AND NOT seemed_live) AS missed,
       count(*) FILTER (seemed_live AND NOT is_live) AS stale
FROM midnights LEFT JOIN states USING (as_of) GROUP BY as_of"""

USERS_COHORT_RETENTION = f"""
WITH {USERS_CTES},
members AS (
    SELECT id, date_trunc('week', {tokyo_day("min(valid_from)")})::DATE AS cohort_week
    FROM versions GROUP BY id),
weeks AS (
    SELECT *, {utc_time("cohort_week + 7 * (week_no::INT + 1)", -9)} AS week_end
    FROM (SELECT *, unnest(range((DATE '2024-02-01' - cohort_week) // 7)) AS week_no FROM members)
    WHERE week_end <= {NOW})
SELECT cohort_week, week_no, count(*) AS cohort_size, count(valid_from) AS retained,
       retained / cohort_size AS retention
FROM weeks LEFT JOIN versions ON weeks.id = versions.id AND {valid_at("week_end")}
GROUP BY cohort_week, week_no"""

USERS_SEGMENT_CUBE = f"""
WITH {USERS_CTES}
SELECT grouping({_PROFILE})::INT AS rolled_up, {_PROFILE}, count(*) AS user_count
FROM current_users GROUP BY CUBE ({_PROFILE}) HAVING count(*) > 0"""

USERS_ANONYMITY_RISK = f"""
WITH {USERS_CTES}
SELECT id, generations, gender, location, count(*) OVER peers AS group_size,
       count(DISTINCT news_category) OVER peers AS distinct_categories
FROM current_users
WINDOW peers AS (PARTITION BY generations, gender, location) QUALIFY group_size < 5"""

DELETION_OUTCOMES = f"""
WITH {USERS_CTES},
leavers AS (
    SELECT id FROM changes
    WHERE change_type = 'DELETE' AND moment > TIMESTAMPTZ '2023-12-17 00:00:00Z'
      AND moment <= TIMESTAMPTZ '2024-01-14 00:00:00Z')
SELECT id, id IN (FROM leavers) AS deleted FROM versions
WHERE {valid_at("TIMESTAMPTZ '2023-12-17 00:00:00Z'")}"""
