"""DuckDB reference SQL for the queries on served recommendation lists."""

from feedops.queries.shared_sql import RESULT_HITS_CTES, USERS_CTES, utc_time, valid_at

SERVED_HITS = f"WITH {RESULT_HITS_CTES} SELECT * FROM hits"

TITLE_POPULARITY = f"""
WITH {RESULT_HITS_CTES}
SELECT title, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST) AS rank
FROM (SELECT unnest(document ->> '$.documents[*][*]') AS title FROM results
      WHERE shape = 'old'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$.documents[*][*]')))
GROUP BY title"""

SERVED_PUBLISHER_EXPOSURE = f"""
WITH {RESULT_HITS_CTES},
publishers AS (SELECT DISTINCT ON (url) url, source.name AS publisher FROM news ORDER BY row_no)
SELECT served_on, publisher, count(*) AS hits, count(DISTINCT user_id) AS users,
       count(DISTINCT url) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY served_on) AS share
FROM hits LEFT JOIN publishers USING (url) GROUP BY served_on, publisher"""

SERVED_TURNOVER = f"""
WITH {RESULT_HITS_CTES},
days AS (
    SELECT user_id, served_on, list(DISTINCT url) AS urls
    FROM hits WHERE url IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT *, lag(served_on) OVER past AS previous_on, lag(urls) OVER past AS earlier
    FROM days WINDOW past AS (PARTITION BY user_id ORDER BY served_on))
SELECT user_id, served_on, previous_on, len(list_intersect(urls, earlier)) AS kept,
       len(urls) - kept AS added, len(earlier) - kept AS removed
FROM pairs WHERE previous_on IS NOT NULL"""

SERVED_TOP_TITLES_BY_SEGMENT = f"""
WITH {USERS_CTES}, {RESULT_HITS_CTES}
SELECT location, generations,
       row_number() OVER (PARTITION BY location, generations ORDER BY count(*) DESC, title) AS rank,
       title, count(*) AS hits, count(DISTINCT user_id) AS users
FROM (SELECT user_id, served_on, title FROM hits WHERE title IS NOT NULL)
JOIN versions ON id = user_id AND {valid_at(utc_time("served_on"))}
GROUP BY location, generations, title QUALIFY rank <= 3"""

STREAM_TITLE_POPULARITY = f"""
WITH {RESULT_HITS_CTES}
SELECT served_on + age AS last_day, title, count(*) AS hits,
       count(*) FILTER (age = 0) AS hits_last_day
FROM (SELECT *, unnest([0, 1, 2]) AS age FROM hits WHERE title IS NOT NULL) GROUP BY ALL"""

EXACT_TITLE_COUNTS = f"""
WITH {RESULT_HITS_CTES}
SELECT title, count(*) AS hits, count(DISTINCT served_on) AS days, count(DISTINCT user_id) AS users
FROM hits WHERE title IS NOT NULL GROUP BY title"""
