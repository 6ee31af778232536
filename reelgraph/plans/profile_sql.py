"""DuckDB reference queries for the data profiling jobs."""

from reelgraph.plans.sampled_network_sql import SAMPLE_CTE

RATINGS_PER_USER = "SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id"
RATINGS_PER_MOVIE = (
    "SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id"
)
MOVIE_MEANS = "SELECT movie_id, avg(rating) FILTER (isfinite(rating)) AS mean_rating FROM ratings GROUP BY movie_id"


def _histogram_sql(query: str, column: str) -> str:
    return f"""
WITH xs AS (
    SELECT CAST({column} AS DOUBLE) AS x FROM ({query}) WHERE {column} IS NOT NULL
), ranged AS (
    SELECT x, min(x) OVER () AS low, max(x) OVER () - min(x) OVER () AS width, count(*) OVER () AS n_all FROM xs
), binned AS (
    SELECT *, CAST(CASE WHEN width = 0 THEN 0 ELSE least(floor((x - low) * 20 / width), 19) END AS INT) AS bin
    FROM ranged
)
SELECT bin, low + bin * width / 20 AS lo, low + (bin + 1) * width / 20 AS hi, count(*) AS n, count(*) / n_all AS density
FROM binned GROUP BY bin, low, width, n_all
"""


USER_ACTIVITY_HISTOGRAM = _histogram_sql(RATINGS_PER_USER, "n_ratings")
MOVIE_POPULARITY_HISTOGRAM = _histogram_sql(RATINGS_PER_MOVIE, "n_ratings")
MOVIE_MEAN_HISTOGRAM = _histogram_sql(MOVIE_MEANS, "mean_rating")

ACTIVITY_SUMMARY = f"""
SELECT count(*) AS n_ratings,
    (SELECT count(*) FROM ({RATINGS_PER_USER})) AS n_users,
    (SELECT count(*) FROM ({RATINGS_PER_MOVIE})) AS n_movies,
    (SELECT avg(n_ratings) FROM ({RATINGS_PER_USER})) AS avg_per_user,
    (SELECT avg(n_ratings) FROM ({RATINGS_PER_MOVIE})) AS avg_per_movie
FROM ratings
"""

QUALITY_CHECKS = """
SELECT 'null_user_id' AS check_name, count(*) - count(user_id) AS n_rows FROM ratings
UNION ALL SELECT 'null_movie_id', count(*) - count(movie_id) FROM ratings
UNION ALL SELECT 'null_rating', count(*) - count(rating) FROM ratings
UNION ALL SELECT 'null_rated_at', count(*) - count(rated_at) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FROM ratings
    WHERE NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""

_SUMMARY_AGGREGATES = """
    count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(*) / nullif(count(DISTINCT user_id), 0) AS avg_per_user,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating,
    stddev_samp(rating) FILTER (isfinite(rating)) AS stddev_rating"""

SAMPLE_FIDELITY = f"""
WITH {SAMPLE_CTE}
SELECT 'all' AS scope, {_SUMMARY_AGGREGATES} FROM ratings WHERE user_id IS NOT NULL
UNION ALL SELECT 'sample', {_SUMMARY_AGGREGATES} FROM sampled_ratings
"""
