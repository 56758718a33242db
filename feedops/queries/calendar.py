"""Default dates and timestamps for the built-in queries."""

from datetime import UTC, date, datetime

NOW = datetime(2024, 1, 15, tzinfo=UTC)
TODAY = NOW.date()

# Time of the first run after all staged responses were fetched.
AFTER_PENDING_PULLS = datetime(2024, 1, 17, tzinfo=UTC)

# As-of time for historical snapshots and cutoff for log compaction.
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

# Date range of the change log, and the date of the midnight that ends its first day.
FIRST_USER_DAY = date(2023, 10, 17)
LAST_USER_DAY = date(2024, 1, 14)
FIRST_USER_MIDNIGHT = date(2023, 10, 18)

# Period for which every location should have weather data (end exclusive).
WEATHER_START = datetime(2024, 1, 1, 15, tzinfo=UTC)
WEATHER_END = datetime(2024, 1, 15, 15, tzinfo=UTC)

# First and last daily runs of the recommendation feed.
FIRST_RUN = datetime(2024, 1, 13, tzinfo=UTC)
LAST_RUN = datetime(2024, 1, 16, tzinfo=UTC)

SEARCH_SNAPSHOT = datetime(2024, 1, 14, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 1, 12, tzinfo=UTC)
DELETION_RISK_CUTOFF = datetime(2023, 12, 17, tzinfo=UTC)
