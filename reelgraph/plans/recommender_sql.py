"""DuckDB reference queries for the recommender jobs that do not need a fitted model."""

from reelgraph.plans.ingest_sql import VALID_RATING_PREDICATE

HOLDOUT_CTE = f"""
split AS (
    SELECT user_id, movie_id, rating, md5('42:' || user_id || ':' || movie_id) < 'c' AS is_training
    FROM ratings WHERE {VALID_RATING_PREDICATE}
), train AS (
    SELECT user_id, movie_id, rating FROM split WHERE is_training
), test AS (
    SELECT user_id, movie_id, rating FROM split WHERE NOT is_training
)"""

COLD_STARTS = f"""
WITH {HOLDOUT_CTE}, known AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS has_user, movie_id IN (SELECT movie_id FROM train) AS has_movie
    FROM test
)
SELECT CASE
        WHEN has_user AND has_movie THEN 'scorable' WHEN has_movie THEN 'new_user' WHEN has_user THEN 'new_movie'
        ELSE 'new_both' END AS status,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM known GROUP BY status
"""

MOVIE_MEAN_ERROR = f"""
WITH {HOLDOUT_CTE}, means AS (SELECT movie_id, avg(rating) AS prediction FROM train GROUP BY movie_id)
SELECT count(*) AS n_scored, sqrt(avg(pow(rating - prediction, 2))) AS rmse FROM test JOIN means USING (movie_id)
"""
