"""Graph algorithms as DuckDB common table expressions (CTEs), shared by the network and social queries.

A graph with prefix `g` consists of the tables `g_vertices (id)` and `g_edges (src, dst)`. The CTE builders
add further `g_...` tables.
"""


def components(g: str) -> str:
    """Build the CTEs `g_arcs`, `g_degrees (id, degree)` and `g_components (id, component, size)`."""
    return f"""
{g}_arcs AS MATERIALIZED (
    SELECT src, dst FROM {g}_edges UNION ALL SELECT dst, src FROM {g}_edges
), {g}_degrees AS (
    SELECT id, count(dst) AS degree FROM {g}_vertices LEFT JOIN {g}_arcs ON id = src GROUP BY id
), {g}_smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM {g}_vertices
    UNION ALL
    SELECT a.dst, min(news.component)
    FROM {g}_smallest news JOIN {g}_arcs a ON a.src = news.id JOIN recurring.{g}_smallest known ON known.id = a.dst
    WHERE news.component < known.component GROUP BY a.dst
), {g}_components AS MATERIALIZED (
    SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM {g}_smallest
)"""


def betweenness(g: str) -> str:
    """Build the edge betweenness CTEs `g_paths`, `g_steps` (final edges of those paths), `g_credits` and `g_scores`.

    Requires the CTEs from `components`.
    """
    return f"""
{g}_search(source, target, distance, n_paths, hop) AS (
    SELECT id, id, 0, CAST(1 AS DOUBLE), 0 FROM {g}_vertices
    UNION ALL
    SELECT source, target, min(distance), sum(n_paths), hop + 1 FROM (
        SELECT * FROM {g}_search WHERE distance >= hop - 1
        UNION ALL
        SELECT source, dst, hop + 1, n_paths, hop FROM {g}_search JOIN {g}_arcs ON src = target WHERE distance = hop
    ) GROUP BY source, target, hop
), {g}_paths AS MATERIALIZED (
    SELECT source, target, distance, n_paths FROM {g}_search WHERE distance = hop
), {g}_moves AS MATERIALIZED (
    SELECT source, src, dst, distance + 1 AS distance, n_paths FROM {g}_paths JOIN {g}_arcs ON src = target
), {g}_steps AS MATERIALIZED (
    SELECT m.source, src, dst, m.distance, m.n_paths / far.n_paths AS share
    FROM {g}_moves m JOIN {g}_paths far ON far.source = m.source AND far.target = dst AND far.distance = m.distance
), {g}_credits(source, target, src, dst, credit) AS (
    SELECT source, dst, src, dst, share FROM {g}_steps
    UNION ALL
    SELECT s.source, later.target, s.src, s.dst, sum(later.credit * s.share)
    FROM {g}_credits later JOIN {g}_steps s ON s.source = later.source AND s.dst = later.src GROUP BY ALL
), {g}_flows(source, src, dst, flow) AS (
    SELECT source, src, dst, share FROM {g}_steps
    UNION ALL
    SELECT s.source, s.src, s.dst, sum(later.flow * s.share)
    FROM {g}_flows later JOIN {g}_steps s ON s.source = later.source AND s.dst = later.src GROUP BY ALL
), {g}_scores AS MATERIALIZED (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(flow) / 2 AS betweenness FROM {g}_flows GROUP BY 1, 2
)"""


def cut(g: str, pruned: str) -> str:
    """Build CTEs for `g_band` (the highest-betweenness edges) and the graph `pruned` with those edges removed.

    Requires the CTEs from `betweenness`.
    """
    return f"""
{g}_band AS MATERIALIZED (
    SELECT *, max(betweenness) OVER () - 2.5 * coalesce(stddev_samp(betweenness) OVER (), 0) AS cutoff
    FROM {g}_scores QUALIFY betweenness >= cutoff - abs(cutoff) * 1e-9
), {pruned}_vertices AS (
    SELECT id FROM {g}_vertices
), {pruned}_edges AS MATERIALIZED (
    SELECT src, dst FROM {g}_edges ANTI JOIN {g}_band USING (src, dst)
), {components(pruned)}"""


def labels(g: str, iterations: int = 5) -> str:
    """Build the label propagation CTEs that produce `g_labels (id, label)`. Requires the CTEs from `components`."""
    iteration_ctes = "".join(f"""
{g}_labels_{iteration + 1} AS (
    SELECT id, first(label ORDER BY votes DESC, label) AS label
    FROM (SELECT dst AS id, label, count(*) AS votes FROM {g}_labels_{iteration} JOIN {g}_arcs ON id = src GROUP BY ALL)
    GROUP BY id
),""" for iteration in range(iterations))
    return f"""
{g}_labels_0 AS (SELECT id, id AS label FROM {g}_vertices), {iteration_ctes}
{g}_labels AS MATERIALIZED (
    SELECT id, coalesce(label, id) AS label FROM {g}_vertices LEFT JOIN {g}_labels_{iterations} USING (id)
)"""


def modularities(g: str, pruned: str) -> str:
    """Build a query for the modularity of connected components, the betweenness cut and label propagation on `g`.

    Requires the CTEs from `cut` and `labels`.
    """
    clusterings = {
        "components": (f"{g}_components", "component"),
        "cut": (f"{pruned}_components", "component"),
        "labels": (f"{g}_labels", "label"),
    }
    return " UNION ALL ".join(f"""
SELECT '{method}' AS method, (SELECT count(DISTINCT {label_column}) FROM {table}) AS n_communities,
    sum(inner_edges / m - pow(degrees / (2 * m), 2)) AS modularity
FROM (
    SELECT count(*) FILTER (a.{label_column} = b.{label_column}) / 2 AS inner_edges, count(*) AS degrees,
        (SELECT count(*) FROM {g}_edges) AS m
    FROM {g}_arcs JOIN {table} a ON a.id = src JOIN {table} b ON b.id = dst GROUP BY a.{label_column}
)""" for method, (table, label_column) in clusterings.items())


def co_rating_network(ratings_table: str, k: int = 4) -> str:
    """Build the CTEs `cells`, `weights`, `weight_stats` and the thresholded graph `strong` from `ratings_table`."""
    return f"""
cells AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id FROM {ratings_table} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), weights AS MATERIALIZED (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS weight
    FROM cells a JOIN cells b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY ALL
), weight_stats AS MATERIALIZED (
    SELECT count(*) // 2 AS n_edges, avg(weight) AS mean_weight, stddev_samp(weight) AS stddev_weight,
        CAST(round_even(mean_weight + {k} * stddev_weight, 0) AS BIGINT) AS threshold
    FROM (SELECT weight FROM weights UNION ALL SELECT weight FROM weights)
), strong_vertices AS (
    SELECT DISTINCT user_id AS id FROM cells
), strong_edges AS MATERIALIZED (
    SELECT * FROM weights WHERE weight > (SELECT threshold FROM weight_stats)
), {components("strong")}"""
