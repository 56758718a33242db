"""DuckDB SQL reference implementation of the table counts after the scheduled run."""

from feedops.queries.news_sql import INSERTED
from feedops.queries.search_sql import best, embedded_cte
from feedops.queries.shared_sql import COLLECTION_CTES, RESPONSE_HOURS_CTES, tokyo_day
from feedops.queries.users_sql import LANDED_USERS

SCHEDULED_RUN = f"""
WITH {LANDED_USERS}, {RESPONSE_HOURS_CTES}, {INSERTED},
hours AS (
    SELECT timestamp, location FROM weather UNION SELECT timestamp, location FROM response_hours),
news AS (
    SELECT row_no, stored_at, url, title, published_at FROM main.news
    UNION ALL
    SELECT (SELECT coalesce(max(row_no), 0) FROM main.news)
               + row_number() OVER (ORDER BY fetched_at, response_id, position),
           fetched_at, url, title, published_at
    FROM inserted),
{COLLECTION_CTES}, {embedded_cte("versions")},
recommended AS {best(3, "published_epoch > epoch(TIMESTAMPTZ '2024-01-14 00:00:00Z')")}
SELECT 'locations' AS table_name, count(*) AS row_count, count(DISTINCT name) AS distinct_count
FROM locations
UNION ALL SELECT 'users_cdc_clean', count(*), count(DISTINCT id) FROM typed WHERE has_type
UNION ALL SELECT 'users', count(*), count(DISTINCT id) FROM current_users
UNION ALL SELECT 'users_anonymized', count(*), count(DISTINCT id) FROM versions
UNION ALL SELECT 'weather', count(*), count(DISTINCT location) FROM hours
UNION ALL SELECT 'daily_stats', count(DISTINCT location), count(DISTINCT location) FROM hours
          WHERE {tokyo_day("timestamp")} = DATE '2024-01-17'
UNION ALL SELECT 'news', count(*), count(DISTINCT url) FROM news
UNION ALL SELECT 'news_vectors', count(*), count(DISTINCT url) FROM collection
UNION ALL SELECT 'news_recommendations', (SELECT count(*) FROM versions), count(DISTINCT url)
          FROM recommended"""
