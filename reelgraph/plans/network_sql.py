"""DuckDB reference queries for the jobs on the co-rating network of all users."""

from reelgraph.plans import graph_sql

NETWORK_CTE = "WITH RECURSIVE " + graph_sql.co_rating_network("ratings")
_SYMMETRIC_EDGES_TEMPLATE = (
    "SELECT src, dst, weight FROM {0} UNION ALL SELECT dst, src, weight FROM {0}"
)

CO_RATING_EDGES = f"{NETWORK_CTE} SELECT * FROM weights"
WEIGHT_STATS = f"{NETWORK_CTE} SELECT * FROM weight_stats"
STRONG_EDGES = f"{NETWORK_CTE} SELECT * FROM strong_edges"

HEAVIEST_EDGES = f"""{NETWORK_CTE}
SELECT CAST(row_number() OVER (ORDER BY weight DESC, src, dst) AS INT) AS position, * FROM weights QUALIFY position <= 5
"""

WEIGHT_DISTRIBUTION = f"""{NETWORK_CTE}
SELECT weight, count(*) AS n_edges, CAST(sum(count(*)) OVER (ORDER BY weight DESC) - count(*) AS BIGINT) AS n_heavier
FROM weights GROUP BY weight
"""

USER_DEGREES = f"""{NETWORK_CTE}
SELECT id AS user_id, count(weight) AS degree, CAST(coalesce(sum(weight), 0) AS BIGINT) AS strength
FROM strong_vertices LEFT JOIN ({_SYMMETRIC_EDGES_TEMPLATE.format("strong_edges")}) ON id = src GROUP BY id
"""

USER_COMPONENTS = f"{NETWORK_CTE} SELECT id AS user_id, component FROM strong_components ORDER BY component DESC, id"

COMPONENT_SIZES = f"""{NETWORK_CTE}
SELECT component, size, row_number() OVER (ORDER BY size DESC, component) AS position
FROM strong_components WHERE id = component
"""

LARGEST_COMPONENT = f"""{NETWORK_CTE}
SELECT id AS user_id, component, size FROM strong_components QUALIFY rank() OVER (ORDER BY size DESC, component) = 1
"""

USER_LABELS = f"""{NETWORK_CTE}, {graph_sql.labels("strong")}
SELECT id AS user_id, label, count(*) OVER (PARTITION BY label) AS community_size FROM strong_labels
"""

COMMUNITY_MOVIES = f"""{NETWORK_CTE}, {graph_sql.labels("strong")}, members AS (
    SELECT id AS user_id, label FROM strong_labels QUALIFY count(*) OVER (PARTITION BY label) > 1
)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, movie_id) AS INT) AS position,
    movie_id, count(*) AS n_members
FROM members JOIN cells USING (user_id) GROUP BY label, movie_id QUALIFY position <= 3
"""

HOPS_FROM_TOP_USER = f"""{NETWORK_CTE}, search(user_id, source, distance, n_paths) USING KEY (user_id) AS (
    SELECT id, id, 0, CAST(1 AS DOUBLE)
    FROM (SELECT id FROM strong_degrees WHERE degree > 0 ORDER BY degree DESC, id LIMIT 1)
    UNION ALL
    SELECT a.dst, f.source, f.distance + 1, sum(f.n_paths)
    FROM search f JOIN strong_arcs a ON a.src = f.user_id ANTI JOIN recurring.search seen ON seen.user_id = a.dst
    GROUP BY a.dst, f.source, f.distance
)
SELECT * FROM search
"""

NEAREST_USERS = f"""{NETWORK_CTE}
SELECT src AS user_id, CAST(row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS INT) AS position,
    dst AS neighbor_id, weight
FROM ({_SYMMETRIC_EDGES_TEMPLATE.format("weights")}) QUALIFY position <= 10
"""

NEAREST_MOVIES = f"""{NETWORK_CTE}
SELECT a.movie_id,
    CAST(row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id) AS INT) AS position,
    b.movie_id AS other_movie_id, count(*) AS weight
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id HAVING count(*) > 1 QUALIFY position <= 10
"""

SIMILAR_USERS = f"""{NETWORK_CTE}, sizes AS (SELECT user_id, count(*) AS n FROM cells GROUP BY user_id)
SELECT src, dst, weight, weight / (a.n + b.n - weight) AS jaccard
FROM weights JOIN sizes a ON a.user_id = src JOIN sizes b ON b.user_id = dst WHERE 3 * weight >= a.n + b.n
"""

NEIGHBOR_PREDICTIONS = f"""{NETWORK_CTE}, opinions AS (
    SELECT user_id, movie_id, avg(rating) AS opinion FROM ratings WHERE isfinite(rating) GROUP BY ALL
), votes AS (
    SELECT request_id, weight, opinion
    FROM score_requests r JOIN ({_SYMMETRIC_EDGES_TEMPLATE.format("strong_edges")}) ON src = r.user_id
        JOIN opinions o ON o.user_id = dst AND o.movie_id = r.movie_id
)
SELECT request_id, count(opinion) AS n_neighbors, sum(opinion * weight) / sum(weight) AS prediction
FROM score_requests LEFT JOIN votes USING (request_id) GROUP BY request_id
"""


def _sweep_graph_cte(k: int) -> str:
    return f"""
k{k}_threshold AS (
    SELECT CAST(round_even(mean_weight + {k} * stddev_weight, 0) AS BIGINT) AS threshold FROM weight_stats
), k{k}_vertices AS (
    SELECT id FROM strong_vertices
), k{k}_edges AS (
    SELECT * FROM weights WHERE weight > (SELECT threshold FROM k{k}_threshold)
), {graph_sql.components(f"k{k}")}"""


def _sweep_row_sql(k: int) -> str:
    return f"""
SELECT {k} AS k, (SELECT threshold FROM k{k}_threshold) AS threshold, (SELECT count(*) FROM k{k}_edges) AS n_edges,
    count(DISTINCT component) AS n_components, count(*) FILTER (size = 1) AS n_isolated,
    coalesce(max(size), 0) AS max_size
FROM k{k}_components
"""


_SWEEP_K_VALUES = (0, 1, 2, 4)
THRESHOLD_SWEEP = f"{NETWORK_CTE}, {','.join(map(_sweep_graph_cte, _SWEEP_K_VALUES))} {'UNION ALL'.join(map(_sweep_row_sql, _SWEEP_K_VALUES))}"

MODULARITIES = f"""{NETWORK_CTE},
{graph_sql.betweenness("strong")}, {graph_sql.cut("strong", "rest")}, {graph_sql.labels("strong")}
{graph_sql.modularities("strong", "rest")}
"""

TRIANGLES = f"""{NETWORK_CTE}, corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM strong_edges a JOIN strong_edges b ON b.src = a.dst JOIN strong_edges c ON c.src = a.src AND c.dst = b.dst
)
SELECT id AS user_id, degree, count(corner) AS n_triangles,
    CASE WHEN degree < 2 THEN 0 ELSE n_triangles / (degree * (degree - 1) / 2) END AS clustering
FROM strong_degrees LEFT JOIN corners ON corner = id GROUP BY id, degree
"""
