"""DuckDB reference SQL for the search queries, using brute-force comparison.

JSON string columns are omitted because their whitespace and number formatting are not fixed.
"""

from feedops.queries.shared_sql import (
    COLLECTION_CTES,
    NOW,
    RESULT_HITS_CTES,
    USERS_CTES,
    character_bigrams,
    squared_distance,
)

_DISTANCE = squared_distance("vector", "embedding")


def embedded_cte(source: str) -> str:
    """Build the `embedded` CTE, with the unit `vector` of each distinct `query` in `source`."""
    return f"""
usable_terms AS (
    SELECT term, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS axis FROM term_vectors
    WHERE term <> '' AND len(embedding) = 32
      AND len(list_filter(embedding, lambda x: isfinite(x))) = 32),
term_sums AS (
    SELECT query, axis, sum(x) AS x
    FROM (SELECT query, unnest(string_split(query, ' ')) AS term
          FROM (SELECT DISTINCT query FROM {source}))
    JOIN usable_terms USING (term) GROUP BY ALL),
embedded AS (
    SELECT query, list_transform(total, lambda x: x / size) AS vector
    FROM (SELECT query, list(x ORDER BY axis) AS total, sqrt(sum(x * x)) AS size
          FROM term_sums GROUP BY query)
    WHERE size > 0)"""


def best(n: int, join_condition: str = "true") -> str:
    """Build a subquery that selects the `n` nearest recent articles for each embedded query."""
    return f"""(
    SELECT query, rank, best[rank][2] AS url, best[rank][1] AS distance
    FROM (SELECT *, generate_subscripts(best, 1) AS rank
          FROM (SELECT query, min(({_DISTANCE}, url), {n}) AS best
                FROM embedded JOIN recent ON {join_condition} GROUP BY query)))"""


def _with_hit_urls(source: str, join_condition: str = "true") -> str:
    return f"""
SELECT {source}.*, coalesce(urls, []) AS hit_urls FROM {source}
LEFT JOIN (SELECT query, list(url ORDER BY rank) AS urls FROM {best(3, join_condition)} GROUP BY query)
    USING (query)"""


_FOR_REQUESTS = f"{COLLECTION_CTES}, {embedded_cte('search_requests')}"
_FOR_USERS = f"{USERS_CTES}, {COLLECTION_CTES}, {embedded_cte('current_users')}"

CURRENT_USER_VECTORS = f"""
WITH {_FOR_USERS} SELECT id, vector FROM current_users JOIN embedded USING (query)"""

NEWS_SEARCH_HITS = f"""
WITH {_FOR_REQUESTS}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_DISTANCE}, url) AS rank,
       url, title, published_epoch, {_DISTANCE} AS distance
FROM search_requests JOIN embedded USING (query)
JOIN collection ON published_epoch > epoch({NOW}) - coalesce(n_days_ago, 3) * 86400::BIGINT
QUALIFY rank <= coalesce(n, 3)"""

NEWS_SEARCH_REPLAY = f"""
WITH {_FOR_REQUESTS}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_DISTANCE}, url) AS rank,
       url, {_DISTANCE} AS distance
FROM search_requests JOIN embedded USING (query)
JOIN collection ON stored_at <= requested_at
 AND published_epoch > epoch(requested_at) - coalesce(n_days_ago, 3) * 86400::BIGINT
QUALIFY rank <= coalesce(n, 3)"""

NEWS_TEXT_SEARCH = f"""
WITH {COLLECTION_CTES},
articles AS (
    SELECT DISTINCT ON (url) * FROM dated_news
    WHERE url IS NOT NULL AND title IS NOT NULL AND published IS NOT NULL ORDER BY row_no),
title_grams AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS title_size
    FROM (SELECT DISTINCT url, title, unnest({character_bigrams("title")}) AS gram FROM articles
          WHERE published_epoch > epoch({NOW}) - 3 * 86400)
    WHERE NOT contains(gram, ' ')),
query_grams AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS query_size
    FROM (SELECT DISTINCT request_id, unnest({character_bigrams("query")}) AS gram
          FROM search_requests)
    WHERE NOT contains(gram, ' ')),
pairs AS (
    SELECT request_id, url, title, count(*) / (query_size + title_size - count(*)) AS similarity
    FROM query_grams JOIN title_grams USING (gram)
    GROUP BY request_id, url, title, query_size, title_size)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, url) AS rank,
       url, title, similarity
FROM pairs QUALIFY rank <= 3"""

SEARCH_MODEL_HIT_URLS = f"""
WITH {_FOR_REQUESTS}, asking AS (SELECT request_id, query FROM search_requests)
{_with_hit_urls("asking", f"published_epoch > epoch({NOW}) - 2 * 86400")}"""

HISTORY_HIT_URLS = f"""
WITH {USERS_CTES}, {COLLECTION_CTES}, asking AS (SELECT id AS user_id, query FROM versions),
{embedded_cte("asking")} {_with_hit_urls("asking")}"""

RECOMMENDED_TITLE_POPULARITY = f"""
WITH {USERS_CTES}, {COLLECTION_CTES}, {embedded_cte("versions")}
SELECT title, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, title) AS rank
FROM versions JOIN {best(3)} USING (query) JOIN recent USING (url) GROUP BY title"""

CURRENT_USER_HIT_URLS = f"""
WITH {USERS_CTES}, {COLLECTION_CTES},
asking AS (SELECT concat_ws(' ', gender, location, news_category) AS query FROM current_users),
{embedded_cte("asking")} {_with_hit_urls("asking")}"""

RECOMMENDATIONS_UNSEEN = f"""
WITH {_FOR_USERS}, {RESULT_HITS_CTES},
distances AS (SELECT query, url, {_DISTANCE} AS distance FROM embedded JOIN recent ON true)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance, url) AS rank,
       url, distance
FROM (SELECT id AS user_id, url, distance FROM current_users JOIN distances USING (query))
ANTI JOIN hits USING (user_id, url) QUALIFY rank <= 3"""

RECOMMENDATIONS_DIVERSIFIED = f"""
WITH {_FOR_USERS},
pool AS (SELECT query, rank, url, distance, embedding FROM {best(20)} JOIN recent USING (url)),
first_pick AS (SELECT * FROM pool WHERE rank = 1),
second_pick AS (
    SELECT DISTINCT ON (query) p.* REPLACE (2 AS rank) FROM pool p JOIN first_pick a USING (query)
    WHERE p.url <> a.url
    ORDER BY p.distance - 0.5 * {squared_distance("p.embedding", "a.embedding")}, p.url),
third_pick AS (
    SELECT DISTINCT ON (query) p.* REPLACE (3 AS rank)
    FROM pool p JOIN first_pick a USING (query) JOIN second_pick b USING (query)
    WHERE p.url NOT IN (a.url, b.url)
    ORDER BY p.distance - 0.5 * least({squared_distance("p.embedding", "a.embedding")},
                                      {squared_distance("p.embedding", "b.embedding")}), p.url)
SELECT id AS user_id, rank, url, distance
FROM current_users
JOIN (FROM first_pick UNION ALL FROM second_pick UNION ALL FROM third_pick) USING (query)"""

RECOMMENDATION_COVERAGE = f"""
WITH {_FOR_USERS},
reach AS (
    SELECT url, title, count(rank) AS users, count(*) FILTER (rank = 1) AS first_choice
    FROM recent LEFT JOIN (FROM current_users JOIN {best(3)} USING (query)) USING (url)
    GROUP BY ALL)
SELECT *, users / nullif(sum(users) OVER (), 0) AS share FROM reach"""

RECOMMENDATION_STALENESS = f"""
WITH {_FOR_USERS},
live AS {best(3)},
dated AS {best(3, "stored_at <= TIMESTAMPTZ '2024-01-14 00:00:00Z'")},
losses AS (
    SELECT query, count(*) AS missed FROM live ANTI JOIN dated USING (query, url) GROUP BY query)
SELECT id AS user_id, coalesce(missed, 0) AS missed, live_distance, snapshot_distance
FROM current_users JOIN embedded USING (query)
LEFT JOIN losses USING (query)
LEFT JOIN (SELECT query, avg(distance) AS live_distance FROM live GROUP BY query) USING (query)
LEFT JOIN (SELECT query, avg(distance) AS snapshot_distance FROM dated GROUP BY query)
    USING (query)"""

STREAM_RECOMMENDATIONS = f"""
WITH {_FOR_USERS}
SELECT id AS user_id, rank, url, distance FROM current_users JOIN {best(3)} USING (query)"""


DAILY_RECOMMENDATION_FEED = f"""
WITH {USERS_CTES}, {COLLECTION_CTES},
runs AS (SELECT {NOW} + INTERVAL (24 * day) HOUR AS run_at FROM range(-2, 2) days(day)),
profiles AS (
    SELECT run_at, id, concat_ws(' ', generations || '代', gender, location, news_category) AS query
    FROM runs JOIN valid ON dropped_at <= run_at
    QUALIFY change_type <> 'DELETE' AND row_number() OVER (
        PARTITION BY run_at, id
        ORDER BY moment DESC, change_type = 'DELETE' DESC, dropped_at DESC, line_no DESC) = 1),
{embedded_cte("profiles")},
indexed AS (
    SELECT DISTINCT ON (url) url, published_epoch, embedding, run_at AS indexed_at
    FROM dated_news JOIN usable_titles USING (title) JOIN runs ON stored_at <= run_at
    WHERE url IS NOT NULL AND published IS NOT NULL ORDER BY run_at, row_no),
searches AS (
    SELECT run_at, query, url,
           row_number() OVER (PARTITION BY run_at, query ORDER BY {_DISTANCE}, url) AS rank
    FROM (SELECT DISTINCT run_at, query FROM profiles) JOIN embedded USING (query)
    JOIN indexed ON indexed_at <= run_at AND published_epoch > epoch(run_at) - 3 * 86400
    QUALIFY rank <= 3),
lists AS (SELECT run_at, id AS user_id, url, rank FROM profiles JOIN searches USING (run_at, query))
SELECT run_at, user_id, url, earlier.rank AS old_rank, lists.rank AS new_rank
FROM (SELECT * REPLACE (run_at + INTERVAL 24 HOUR AS run_at) FROM lists) earlier
FULL JOIN lists USING (run_at, user_id, url)
WHERE run_at IN (FROM runs) AND old_rank IS DISTINCT FROM new_rank"""
