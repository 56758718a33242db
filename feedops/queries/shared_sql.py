"""Shared expressions and CTEs for the DuckDB reference SQL.

The SQL favours obvious correctness over scalability and is independent of the Spark code.
Each `*_CTES` constant is a list of common table expressions.
"""

NOW = "TIMESTAMPTZ '2024-01-15 00:00:00Z'"
NEW_YEAR = "TIMESTAMPTZ '2024-01-01 00:00:00Z'"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def instant(text: str) -> str:
    return rf"""TRY_CAST(CASE
        WHEN starts_with({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN {text}
    END AS TIMESTAMPTZ)"""


def day(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d')"
    is_parseable = f"{matches_format} AND NOT starts_with({text}, '0000')"
    return f"TRY_CAST(CASE WHEN {is_parseable} THEN {text} END AS DATE)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def tokyo_day(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) + INTERVAL 9 HOUR AS DATE)"


def utc_time(date: str, hour: int = 0) -> str:
    return f"timezone('UTC', {date} + INTERVAL ({hour}) HOUR)"


def valid_at(timestamp: str) -> str:
    return f"valid_from <= {timestamp} AND coalesce(valid_to, 'infinity') > {timestamp}"


def squared_distance(left: str, right: str) -> str:
    terms = (f"pow({left}[{dim}]::DOUBLE - {right}[{dim}], 2)" for dim in range(1, 33))
    return f"({' + '.join(terms)})"


def character_bigrams(text: str) -> str:
    lowercased = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"list_transform(range(1, length({text})), lambda i: substr({lowercased}, i, 2))"


USERS_CTES = f"""
typed AS (
    SELECT *, {instant("timestamp")} AS moment, {day("date_of_birth")} AS born,
           CAST(floor((2024 - year(born)) / 10) * 10 AS BIGINT) AS generations,
           coalesce(change_type IN ('INSERT', 'UPDATE', 'DELETE'), false) AS has_type
    FROM users_cdc_raw),
valid AS (SELECT * FROM typed WHERE has_type AND id IS NOT NULL AND moment IS NOT NULL),
changes AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY id, moment
        ORDER BY change_type = 'DELETE' DESC, dropped_at DESC, line_no DESC) = 1),
versions AS (
    SELECT *, moment AS valid_from, lead(moment) OVER (PARTITION BY id ORDER BY moment) AS valid_to,
           concat_ws(' ', generations || '代', gender, location, news_category) AS query
    FROM changes QUALIFY change_type <> 'DELETE'),
current_users AS (SELECT * FROM versions WHERE valid_to IS NULL)"""

RESPONSE_HOURS_CTES = f"""
well_formed AS (
    SELECT * FROM weather_responses
    WHERE location IS NOT NULL AND interval_seconds > 0 AND time_end >= time_start
      AND len(temperature_2m) = ceil((time_end - time_start) / nullif(interval_seconds, 0))
      AND len(rain) = len(temperature_2m)),
response_hours AS (
    SELECT response_id, fetched_at, to_timestamp(time_start + step * interval_seconds) AS timestamp,
           location, {finite_or_null("w.temperature_2m[step + 1]")} AS temperature_2m,
           {finite_or_null("w.rain[step + 1]")} AS rain
    FROM (SELECT *, unnest(range(len(rain))) AS step FROM well_formed) w)"""

LISTINGS_CTES = """
bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM news_responses),
listings AS (
    SELECT response_id, fetched_at, position,
           json_type(article, '$.source') = 'OBJECT' AS has_source,
           article ->> '$.source.id' AS source_id, article ->> '$.source.name' AS source_name,
           article ->> 'author' AS author, article ->> 'title' AS title,
           article ->> 'description' AS description, article ->> 'url' AS url,
           article ->> 'urlToImage' AS url_to_image, article ->> 'publishedAt' AS published_at,
           article ->> 'content' AS content
    FROM (SELECT response_id, fetched_at, unnest(list) AS article,
                 generate_subscripts(list, 1) AS position
          FROM (SELECT *, json_extract(document, '$.articles[*]') AS list FROM bodies))
    WHERE json_type(article) = 'OBJECT')"""

COLLECTION_CTES = f"""
usable_titles AS (
    SELECT * FROM title_vectors
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32),
dated_news AS (
    SELECT *, {instant("published_at")} AS published,
           epoch_us(published) // 1000000 - (epoch_us(published) % 1000000 < 0)::INT
               AS published_epoch
    FROM news),
collection AS (
    SELECT url, title, published_epoch, embedding, row_no, stored_at
    FROM dated_news JOIN usable_titles USING (title)
    WHERE url IS NOT NULL AND published IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_no) = 1),
recent AS (SELECT * FROM collection WHERE published_epoch > epoch({NOW}) - 3 * 86400)"""

RESULT_HITS_CTES = f"""
results AS (
    SELECT *, CASE WHEN json_valid(result) THEN result::JSON END AS document,
           CASE WHEN json_type(document, '$.documents') = 'ARRAY'
                     AND list_has_all(['ARRAY'], json_type(document, '$.documents[*]')) THEN 'old'
                WHEN json_type(document) = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'new'
           END AS shape
    FROM served_results),
old_lists AS (
    SELECT user_id, served_on, shape, document ->> '$.documents[*][*]' AS titles,
           document ->> '$.ids[*][*]' AS urls, document -> '$.metadatas[*][*]' AS details,
           document ->> '$.distances[*][*]' AS distances
    FROM results WHERE shape = 'old'),
hits AS (
    SELECT user_id, served_on, shape, rank, urls[rank] AS url, titles[rank] AS title,
           to_timestamp(TRY_CAST(details[rank] ->> 'publishedAt' AS BIGINT)) AS published_at,
           TRY_CAST(distances[rank] AS DOUBLE) AS distance
    FROM (SELECT *, generate_subscripts(titles, 1) AS rank FROM old_lists)
    UNION ALL
    SELECT user_id, served_on, shape, rank, hit ->> 'id', hit ->> 'title',
           {instant("(hit ->> 'publishedAt')")}, TRY_CAST(hit ->> 'distance' AS DOUBLE)
    FROM (SELECT *, unnest(json_extract(document, '$[*]')) AS hit,
                 generate_subscripts(json_extract(document, '$[*]'), 1) AS rank
          FROM results WHERE shape = 'new'))"""
