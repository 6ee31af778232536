"""DuckDB reference queries for the ingest jobs."""

VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
)

VALIDATED_LINES_CTE = """
fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f FROM rating_lines
), checked AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' OR line = 'userId,movieId,rating,timestamp' THEN 'skipped'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '(-?[0-9]{1,18})?') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], '(-?[0-9]{1,18})?') THEN 'movie_id'
        WHEN NOT regexp_full_match(f[3], '(-?[0-9]{1,18}([.][0-9]+)?)?') THEN 'rating'
        WHEN NOT regexp_full_match(f[4], '(-?[0-9]{1,18})?') THEN 'timestamp'
        ELSE 'good' END AS verdict
    FROM fields
)"""

VALID_RATINGS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating
FROM checked WHERE verdict = 'good'
"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, line, verdict AS reason FROM checked WHERE verdict NOT IN ('good', 'skipped')
"""

USER_ITEM_MATRIX = "SELECT user_id, movie_id, rating FROM ratings"

LATEST_MATRIX = f"""
SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rating, count(*) AS n_rows
FROM ratings WHERE {VALID_RATING_PREDICATE} GROUP BY user_id, movie_id
"""

MERGED_MATRIX = f"""
WITH offers AS (
    SELECT user_id, movie_id, rating, rated_at, NULL AS event_id FROM ratings WHERE {VALID_RATING_PREDICATE}
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, event_id FROM rating_feed WHERE {VALID_RATING_PREDICATE}
)
SELECT user_id, movie_id, rating, rated_at, CASE
    WHEN event_id IS NULL THEN 'kept'
    WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
    ELSE 'inserted' END AS status
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
"""
