"""Schemas of the input tables and specs of the tables that jobs maintain."""

from feedops.sources.tables import TableSpec

USER_DROP = (
    "change_type string, id string, timestamp string, date_of_birth string, gender string,"
    " last_name string, first_name string, location string, news_category string"
)
ARRIVAL = "dropped_at timestamp, line_no bigint"
RAW_CHANGE = f"{USER_DROP}, {ARRIVAL}"
CLEAN_CHANGE = (
    "change_type string, id string, timestamp timestamp, date_of_birth date, gender string,"
    f" last_name string, first_name string, location string, news_category string, {ARRIVAL}"
)
ANONYMIZED_CHANGE = (
    "change_type string, id string, timestamp timestamp, generations bigint, gender string,"
    f" location string, news_category string, {ARRIVAL}"
)
WEATHER_HOUR = "timestamp timestamp, location string, temperature_2m float, rain float"
DELIVERY = "response_id bigint, fetched_at timestamp"
WEATHER_RESPONSE = (
    f"{DELIVERY}, location string, latitude double, longitude double, time_start bigint,"
    " time_end bigint, interval_seconds int, temperature_2m array<float>, rain array<float>"
)
TEMPERATURE_STATS = "temp_min float, temp_max float, temp_avg double"
ARTICLE = (
    "row_no bigint, stored_at timestamp, source struct<id: string, name: string>, author string,"
    " title string, description string, url string, url_to_image string, published_at string,"
    " content string"
)
NEWS_RESPONSE = f"{DELIVERY}, body string"
COLLECTION_ENTRY = (
    "url string, title string, published_epoch bigint, embedding array<float>, row_no bigint,"
    " stored_at timestamp"
)

INPUTS = {
    "users_cdc_raw": RAW_CHANGE,
    "locations": "name string, lat double, lon double",
    "dimension_lines": "file_name string, line_no bigint, line string",
    "weather": WEATHER_HOUR,
    "weather_responses": WEATHER_RESPONSE,
    "news": ARTICLE,
    "news_responses": NEWS_RESPONSE,
    "title_vectors": "title string, embedding array<float>",
    "term_vectors": "term string, embedding array<float>",
    "search_requests": (
        "request_id bigint, requested_at timestamp, query string, n int, n_days_ago int"
    ),
    "served_results": "user_id string, served_on date, result string",
    "embedding_model": "file_name string, content binary",
}

USERS_CDC_RAW = TableSpec("users_cdc_raw", RAW_CHANGE)
USERS_CDC_CLEAN = TableSpec("users_cdc_clean", CLEAN_CHANGE)
USERS_CDC_ANONYMIZED = TableSpec("users_cdc_anonymized", ANONYMIZED_CHANGE)
USERS_CDC_AGED_AT_INGEST = TableSpec("users_cdc_aged_at_ingest", ANONYMIZED_CHANGE)
USERS_CDC_RETAINED = TableSpec("users_cdc_retained", f"{RAW_CHANGE}, erased boolean")
USERS_LATEST = TableSpec("users_latest", CLEAN_CHANGE, partition=None)
USERS_INTERVALS = TableSpec(
    "users_intervals", f"{ANONYMIZED_CHANGE}, __END_AT timestamp", "end_month", "date"
)
USERS_CHANGE_FEED = TableSpec(
    "users_change_feed",
    "dropped_at timestamp, id string, action string, timestamp timestamp, location string,"
    " news_category string",
)
USERS_CHANGE_FEED_STATE = TableSpec(
    "users_change_feed_state", CLEAN_CHANGE, partition=None
)
USER_SEGMENTS_STATE = TableSpec(
    "user_segments_state",
    "change_type string, id string, timestamp timestamp, location string, news_category string,"
    f" {ARRIVAL}",
    partition=None,
)
USER_SEGMENTS = TableSpec(
    "user_segments",
    "location string, news_category string, user_count bigint",
    partition=None,
)

WEATHER = TableSpec("weather", WEATHER_HOUR, "date", "date")
WEATHER_REVISED = TableSpec(
    "weather_revised", f"{WEATHER_HOUR}, action string", "date", "date"
)
WEATHER_REJECTS = TableSpec("weather_rejects", WEATHER_RESPONSE)
WEATHER_LATEST = TableSpec(
    "weather_latest", f"{WEATHER_HOUR}, {DELIVERY}", "date", "date"
)
WEATHER_DAILY_STATS = TableSpec(
    "weather_daily_stats",
    f"location string, hours bigint, {TEMPERATURE_STATS}, rain_sum double",
    "date",
    "date",
)
DAILY_STATS_HISTORY = TableSpec(
    "daily_stats_history",
    f"location string, {TEMPERATURE_STATS}, user_count bigint",
    "date",
    "date",
)

NEWS = TableSpec("news", ARTICLE)
NEWS_REJECTS = TableSpec("news_rejects", f"{NEWS_RESPONSE}, status string")
NEWS_FIRST_SEEN = TableSpec(
    "news_first_seen",
    f"url string, {DELIVERY}, title string, publisher string, published_time timestamp",
)
NEWS_VECTORS = TableSpec("news_vectors", COLLECTION_ENTRY)
NEWS_VECTORS_ARCHIVE = TableSpec("news_vectors_archive", COLLECTION_ENTRY)
NEWS_VECTORS_REJECTS = TableSpec(
    "news_vectors_rejects",
    "row_no bigint, stored_at timestamp, url string, title string, published_epoch bigint,"
    " status string",
)
TEXT_VECTORS = TableSpec("text_vectors", "text string, embedding array<float>")

LIVE_ARTICLES = TableSpec("live_articles", COLLECTION_ENTRY)
LIVE_SEARCHES = TableSpec(
    "live_searches",
    "query_id string, vector array<double>,"
    " hits array<struct<distance: double, url: string, published_epoch: bigint>>",
    partition=None,
)
LIVE_PROFILES = TableSpec(
    "live_profiles", f"{ANONYMIZED_CHANGE}, query_id string", partition=None
)
EMITTED_LISTS = TableSpec(
    "emitted_lists", "user_id string, urls array<string>", partition=None
)
RECOMMENDATION_FEED = TableSpec(
    "recommendation_feed",
    "run_at timestamp, user_id string, url string, old_rank bigint, new_rank bigint",
)
ROLLING_TITLE_COUNTS = TableSpec(
    "rolling_title_counts",
    "title string, hits bigint, hits_last_day bigint",
    "last_day",
    "date",
)
TITLE_REACH_SKETCHES = TableSpec(
    "title_reach_sketches", "title string, sketch binary", "served_on", "date"
)
