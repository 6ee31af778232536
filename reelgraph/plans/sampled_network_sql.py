"""DuckDB reference queries for the jobs on the user sample."""

from reelgraph.plans import graph_sql

SAMPLE_CTE = """
sampled_users AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM ratings)
    WHERE md5('42:' || user_id) < '8' ORDER BY md5('42:' || user_id) LIMIT 27000
), sampled_ratings AS (
    SELECT user_id, movie_id, rating FROM ratings SEMI JOIN sampled_users USING (user_id)
)"""


def _subgraph_cte(ratings_table: str, k: int) -> str:
    return f"""
WITH RECURSIVE {SAMPLE_CTE}, {graph_sql.co_rating_network(ratings_table, k)}, largest_vertices AS MATERIALIZED (
    SELECT id FROM strong_components WHERE size > 1 QUALIFY rank() OVER (ORDER BY size DESC, component) = 1
), largest_edges AS MATERIALIZED (
    SELECT * FROM strong_edges SEMI JOIN largest_vertices ON id = src
)"""


def _run_summary_sql(run_no: int, ratings_table: str, k: int) -> str:
    return f"""({_subgraph_cte(ratings_table, k)}
SELECT {run_no} AS run_no, {k} AS k, (SELECT count(DISTINCT user_id) FROM {ratings_table}) AS n_users, threshold,
    (SELECT count(*) FROM strong_edges) AS n_edges, (SELECT count(*) FROM largest_vertices) AS subgraph_users,
    (SELECT count(*) FROM largest_edges) AS subgraph_edges
FROM weight_stats)"""


_SUBGRAPH_CTE = _subgraph_cte("sampled_ratings", 4)
_BETWEENNESS_CTE = f"{_SUBGRAPH_CTE}, {graph_sql.components('largest')}, {graph_sql.betweenness('largest')}"

SAMPLED_USERS = f"WITH {SAMPLE_CTE} SELECT * FROM sampled_users"
SAMPLED_RATINGS = f"WITH {SAMPLE_CTE} SELECT * FROM sampled_ratings"
STRONG_EDGES = f"{_SUBGRAPH_CTE} SELECT *, (SELECT threshold FROM weight_stats) AS threshold FROM strong_edges"
SUBGRAPH_EDGES = f"{_SUBGRAPH_CTE} SELECT * FROM largest_edges"
SUBGRAPH_BETWEENNESS = f"{_BETWEENNESS_CTE} SELECT * FROM largest_scores"

STAGE_COUNTS = f"""{_SUBGRAPH_CTE}
SELECT 'sampled_users' AS stage, count(*) AS n_rows FROM sampled_users
UNION ALL SELECT 'sampled_ratings', count(*) FROM sampled_ratings
UNION ALL SELECT 'pairs', count(*) FROM sampled_ratings a JOIN sampled_ratings b USING (movie_id)
UNION ALL SELECT 'vertices', count(*) FROM strong_vertices
UNION ALL SELECT 'strong_edges', count(*) FROM strong_edges
UNION ALL SELECT 'subgraph_edges', count(*) FROM largest_edges
"""

USER_COMMUNITIES = f"""{_BETWEENNESS_CTE}, {graph_sql.cut("largest", "rest")}, {graph_sql.labels("rest")}
SELECT id AS user_id, degree, component, label
FROM rest_degrees JOIN rest_components USING (id) JOIN rest_labels USING (id)
"""

RERUNS = " UNION ALL ".join(
    [
        _run_summary_sql(1, "sampled_ratings", 4),
        _run_summary_sql(2, "sampled_ratings", 2),
        _run_summary_sql(3, "ratings", 2),
    ]
)
