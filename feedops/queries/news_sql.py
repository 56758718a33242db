"""DuckDB SQL reference implementations of the news queries."""

from feedops.queries.shared_sql import (
    COLLECTION_CTES,
    LISTINGS_CTES,
    character_bigrams,
    instant,
    squared_distance,
    tokyo_day,
)
from feedops.queries.users_sql import LOAD_DIMENSION_FILES

_TEXTS = "author, title, description, url, url_to_image, published_at, content"

INSERTED = f"""{LISTINGS_CTES},
inserted AS (
    SELECT * FROM listings ANTI JOIN main.news USING (url)
    QUALIFY url IS NULL OR rank() OVER (PARTITION BY url ORDER BY fetched_at, response_id) = 1)"""

INGEST_NEWS = f"""
WITH {INSERTED}
SELECT source, {_TEXTS} FROM news
UNION ALL
SELECT CASE WHEN has_source THEN {{'id': source_id, 'name': source_name}} END, {_TEXTS}
FROM inserted"""

STREAM_NEWS_FIRST_SEEN = f"""
WITH {LISTINGS_CTES}
SELECT DISTINCT ON (url) url, response_id, fetched_at, title, source_name AS publisher,
       {instant("published_at")} AS published_time
FROM listings ANTI JOIN news USING (url) WHERE url IS NOT NULL ORDER BY response_id, position"""

NEWS_RESPONSE_ARTICLES = f"""
WITH {LISTINGS_CTES}
SELECT response_id, position, source_id, source_name, {_TEXTS},
       {instant("published_at")} AS published_time
FROM listings"""

NEWS_MERGE_METRICS = f"""
WITH {INSERTED}
SELECT response_id,
       CASE WHEN document IS NULL THEN 'invalid'
            WHEN json_type(document, '$.articles') = 'ARRAY' THEN 'ok' ELSE 'no_articles' END
           AS status,
       (SELECT count(*) FROM listings l WHERE l.response_id = b.response_id) AS num_source_rows,
       (SELECT count(*) FROM inserted i WHERE i.response_id = b.response_id) AS num_inserted_rows
FROM bodies b"""

NEWS_PUBLISHER_DAILY = f"""
WITH {COLLECTION_CTES}
SELECT source.name AS publisher, {tokyo_day("published")} AS date, count(*) AS articles,
       count(DISTINCT title) AS titles, count(nullif(author, '')) AS with_author,
       count(nullif(content, '')) AS with_content,
       median((epoch_us(stored_at) - epoch_us(published)) / 1e6) AS median_delay_seconds
FROM (SELECT DISTINCT ON (url) * FROM dated_news WHERE url IS NOT NULL ORDER BY row_no)
GROUP BY ALL"""

NEWS_HEADLINE_LIFETIMES = f"""
WITH {LISTINGS_CTES},
runs AS (
    SELECT *, dense_rank() OVER (ORDER BY fetched_at, response_id)
              - dense_rank() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS run
    FROM listings)
SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT response_id) AS responses, min(position) AS best_position,
       count(DISTINCT run) AS stints
FROM runs WHERE url IS NOT NULL GROUP BY url"""

NEWS_MISSED_EDITS = f"""
WITH {LISTINGS_CTES},
copies AS (
    SELECT url, title, row_no FROM news
    UNION ALL BY NAME SELECT url, title, fetched_at, response_id AS pull, position FROM listings)
SELECT url, first(title ORDER BY row_no NULLS LAST, fetched_at, pull, position) AS stored_title,
       last(title ORDER BY row_no NULLS LAST, fetched_at, pull, position) AS latest_title,
       last(pull ORDER BY row_no NULLS LAST, fetched_at, pull, position) AS response_id
FROM copies WHERE url IS NOT NULL GROUP BY url
HAVING response_id IS NOT NULL AND stored_title IS DISTINCT FROM latest_title"""

UPDATE_NEWS_VECTORS = f"""
WITH {COLLECTION_CTES} SELECT url, title, published_epoch, embedding FROM collection"""

VECTOR_COLLECTION_AUDIT = f"""
WITH {COLLECTION_CTES}
SELECT row_no, url,
       CASE WHEN url IS NULL THEN 'no_url' WHEN published IS NULL THEN 'bad_time'
            WHEN title IS NULL THEN 'no_title'
            WHEN title NOT IN (SELECT title FROM title_vectors) THEN 'no_vector'
            WHEN title NOT IN (SELECT title FROM usable_titles) THEN 'bad_vector'
            WHEN row_no IN (SELECT row_no FROM collection) THEN 'indexed' ELSE 'duplicate' END
           AS status
FROM dated_news"""

VECTOR_COLLECTION_EXPIRY = f"""
WITH {COLLECTION_CTES}
SELECT url, published_epoch, {tokyo_day("to_timestamp(published_epoch)")} AS published_day,
       CASE WHEN url IN (SELECT url FROM recent) THEN 'active' ELSE 'archived' END AS tier
FROM collection"""

NEWS_RELATED_ARTICLES = f"""
WITH {COLLECTION_CTES},
lists AS (
    SELECT a.url, min(({squared_distance("a.embedding", "b.embedding")}, b.url), 3) AS best
    FROM collection a JOIN collection b
      ON b.published_epoch BETWEEN a.published_epoch - 259200 AND a.published_epoch + 259200
    WHERE a.title <> b.title GROUP BY a.url)
SELECT url, rank, best[rank][2] AS related_url, best[rank][1] AS distance
FROM (SELECT *, generate_subscripts(best, 1) AS rank FROM lists)"""

NEWS_CATEGORY_TAGS = f"""
WITH {COLLECTION_CTES},
entries AS ({LOAD_DIMENSION_FILES}),
categories AS (
    SELECT term, list_transform(embedding, lambda x: x / size) AS direction
    FROM (SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: pow(x, 2)))) AS size
          FROM term_vectors WHERE len(embedding) = 32 AND list_count(embedding) = 32)
    WHERE isfinite(size) AND size > 0
      AND term IN (SELECT kanji FROM entries WHERE file_name = 'news_categories.csv')),
lists AS (
    SELECT url,
           (SELECT min(({squared_distance("embedding", "direction")}, term), 2) FROM categories)
                    AS best
    FROM collection)
SELECT url, best[1][2] AS category, best[1][1] AS distance, best[2][2] AS runner_up FROM lists"""

NEWS_STORY_GROUPS = f"""
WITH RECURSIVE {COLLECTION_CTES},
links AS MATERIALIZED (
    SELECT a.url, b.url AS other FROM collection a JOIN collection b
      ON {squared_distance("a.embedding", "b.embedding")} <= 0.05),
chains AS (
    SELECT url, other FROM links
    UNION
    SELECT chains.url, links.other FROM chains JOIN links ON chains.other = links.url)
SELECT url, min(other) AS story_url, count(*) AS story_size FROM chains GROUP BY url"""

TITLE_NGRAM_VECTORS = f"""
WITH counts AS (
    SELECT row_no, gram, count(*) AS occurrences
    FROM (SELECT row_no, unnest({character_bigrams("title")}) AS gram FROM news) GROUP BY ALL)
SELECT *, occurrences / sqrt(sum(occurrences * occurrences) OVER (PARTITION BY row_no)) AS weight
FROM counts"""

ENCODER_TITLES = f"""
WITH {COLLECTION_CTES}
SELECT title, embedding,
       embedding IS NOT NULL AND min(stored_at) < TIMESTAMPTZ '2024-01-12 00:00:00Z' AS is_training
FROM news LEFT JOIN usable_titles USING (title) WHERE title IS NOT NULL GROUP BY title, embedding"""

TEXTS_TO_EMBED = """
SELECT text FROM (SELECT title AS text FROM news UNION SELECT query FROM search_requests)
WHERE text IS NOT NULL"""

# Expected output of `headlines_to_collection`, excluding the embeddings, which require the model.
EMBEDDED_HEADLINES = f"""
WITH {INSERTED},
arrivals AS (
    SELECT url, title, published_at, 1 AS run, row_no AS place FROM news
    UNION ALL
    SELECT url, title, published_at, 2,
           row_number() OVER (ORDER BY fetched_at, response_id, position)
    FROM inserted)
SELECT DISTINCT ON (url) url, title,
       epoch_us(published) // 1000000 - (epoch_us(published) % 1000000 < 0)::INT AS published_epoch,
       run
FROM (SELECT *, {instant("published_at")} AS published FROM arrivals)
WHERE url IS NOT NULL AND title IS NOT NULL AND published IS NOT NULL ORDER BY run, place"""
