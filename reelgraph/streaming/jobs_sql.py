"""DuckDB SQL for the expected results of the streaming jobs after all input has been processed."""

from reelgraph.plans.ingest_sql import VALIDATED_LINES_CTE, VALID_RATING_PREDICATE
from reelgraph.plans.network_sql import NETWORK_CTE
from reelgraph.plans.social_sql import FRIENDS_CTE

_DEDUPLICATED_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
_COUNT_AND_MEAN = (
    "count(*) AS n_ratings, avg(rating) FILTER (isfinite(rating)) AS mean_rating"
)

MOVIE_STATS = (
    f"SELECT movie_id, {_COUNT_AND_MEAN} FROM {_DEDUPLICATED_EVENTS} GROUP BY movie_id"
)
FRIEND_COMPONENTS = f"{FRIENDS_CTE} SELECT id, component FROM friend_components"

FILE_COUNTS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) FILTER (verdict = 'good') AS n_good,
    count(*) FILTER (verdict NOT IN ('good', 'skipped')) AS n_bad, count(*) FILTER (verdict = 'skipped') AS n_skipped
FROM checked GROUP BY file_name
"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) - count(event_id) AS n_stored, count(event_id) AS n_new, count(*) AS n_ratings
FROM (SELECT user_id, NULL AS event_id FROM ratings UNION ALL SELECT user_id, event_id FROM {_DEDUPLICATED_EVENTS}) GROUP BY user_id
"""

DAILY_RATINGS = f"""
SELECT rated_at - (rated_at % 86400 + 86400) % 86400 AS day_start, {_COUNT_AND_MEAN},
    count(*) FILTER (floor(epoch(received_at)) - rated_at > 86400) AS n_late
FROM {_DEDUPLICATED_EVENTS} WHERE rated_at IS NOT NULL GROUP BY day_start
"""

LATEST_RATINGS = f"""
SELECT user_id, movie_id, event_id, rating, rated_at FROM rating_feed WHERE {VALID_RATING_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
"""

INCREMENTAL_STRONG_EDGES = f"""{NETWORK_CTE}, all_cells AS (
    SELECT user_id, movie_id FROM cells UNION SELECT user_id, movie_id FROM rating_feed
), grown AS (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS weight
    FROM all_cells a JOIN all_cells b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY ALL
)
SELECT src, dst, grown.weight, coalesce(weights.weight, 0) AS stored_weight
FROM grown LEFT JOIN weights USING (src, dst) WHERE grown.weight > (SELECT threshold FROM weight_stats)
"""
