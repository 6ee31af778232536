"""DuckDB reference queries for the path and betweenness jobs on the social graph."""

from reelgraph.plans import graph_sql
from reelgraph.plans.social_sql import FRIENDS_CTE

BETWEENNESS_CTE = f"{FRIENDS_CTE}, {graph_sql.betweenness('friend')}"

COMPONENTS = f"{FRIENDS_CTE} SELECT * FROM friend_components"
DISTANCES = f"{BETWEENNESS_CTE} SELECT source, target, distance FROM friend_paths"
PATH_COUNTS = f"{BETWEENNESS_CTE} SELECT * FROM friend_paths"
BETWEENNESS = f"{BETWEENNESS_CTE} SELECT * FROM friend_scores"
TOP_BAND = (
    f"{BETWEENNESS_CTE}, {graph_sql.cut('friend', 'rest')} SELECT * FROM friend_band"
)

PAIR_CREDITS = f"""{BETWEENNESS_CTE}
SELECT source, target, least(src, dst) AS src, greatest(src, dst) AS dst, credit FROM friend_credits
"""

PATH_LISTS = f"""{BETWEENNESS_CTE}, walks(source, target, path, distance) AS (
    SELECT id, id, id, 0 FROM people
    UNION ALL
    SELECT w.source, s.dst, w.path || ',' || s.dst, s.distance
    FROM walks w JOIN friend_steps s ON s.source = w.source AND s.src = w.target
)
SELECT * FROM walks
"""

PATH_SUMMARY = f"""{BETWEENNESS_CTE}
SELECT component, size, count(*) FILTER (distance = 1) // 2 AS n_edges, max(distance) AS diameter,
    avg(nullif(distance, 0)) AS mean_distance
FROM friend_paths JOIN friend_components ON id = source GROUP BY component, size
"""
