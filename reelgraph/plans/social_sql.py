"""DuckDB reference queries for the jobs that build and edit the social graph."""

from reelgraph.plans import graph_sql

FRIENDS_CTE = f"""
WITH RECURSIVE friend_vertices AS (
    SELECT id FROM people
), links AS (
    SELECT * FROM friendships WHERE src <> dst AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
), friend_edges AS MATERIALIZED (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS n_rows,
        bool_or(relationship = 'friend') AS is_friend
    FROM links GROUP BY 1, 2
), {graph_sql.components("friend")}"""

_REMOVALS = (
    "SELECT src, dst FROM edge_removals UNION SELECT dst, src FROM edge_removals"
)

CANONICAL_EDGES = f"{FRIENDS_CTE} SELECT src, dst, n_rows FROM friend_edges"
LINKED_PEOPLE = f"{FRIENDS_CTE} SELECT * FROM people SEMI JOIN friend_arcs ON id = src"
REMAINING_EDGES = f"{FRIENDS_CTE} SELECT src, dst FROM friend_edges ANTI JOIN ({_REMOVALS}) USING (src, dst)"

LINKS_WITH_ENDPOINTS = f"""{FRIENDS_CTE}
SELECT DISTINCT src, dst, relationship, a.name AS src_name, a.age AS src_age, b.name AS dst_name, b.age AS dst_age
FROM links JOIN people a ON a.id = src JOIN people b ON b.id = dst
"""

LINK_AUDIT = """
SELECT CASE
        WHEN src IS NULL OR dst IS NULL THEN 'null_end'
        WHEN src NOT IN (SELECT id FROM people) OR dst NOT IN (SELECT id FROM people) THEN 'unknown_end'
        WHEN src = dst THEN 'self_link'
        WHEN NOT EXISTS (SELECT 1 FROM friendships back WHERE back.src = f.dst AND back.dst = f.src) THEN 'one_way'
        ELSE 'mirrored' END AS status,
    CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_pairs
FROM (SELECT src, dst, count(*) AS n FROM friendships GROUP BY src, dst) f GROUP BY 1
"""

FRIEND_DEGREES = f"""{FRIENDS_CTE}
SELECT id, count(n_rows) AS degree, count(*) FILTER (is_friend) AS friend_degree
FROM people LEFT JOIN (SELECT unnest([src, dst]) AS id, n_rows, is_friend FROM friend_edges) USING (id) GROUP BY id
"""

ADULT_EDGES = f"""{FRIENDS_CTE}
SELECT src, dst, a.age AS src_age, b.age AS dst_age
FROM friend_edges JOIN people a ON a.id = src JOIN people b ON b.id = dst WHERE a.age >= 18 AND b.age >= 18
"""

ADJACENCY = f"""{FRIENDS_CTE}
SELECT id, coalesce(string_agg(dst, ',' ORDER BY dst), '') AS neighbors, count(dst) AS degree
FROM people LEFT JOIN friend_arcs ON id = src GROUP BY id
"""

PRUNED_ADJACENCY = f"""{FRIENDS_CTE}, marked AS (
    SELECT src, dst, is_gone FROM friend_arcs LEFT JOIN (SELECT *, true AS is_gone FROM ({_REMOVALS})) USING (src, dst)
)
SELECT id, coalesce(string_agg(dst, ',' ORDER BY dst) FILTER (is_gone IS NULL), '') AS neighbors,
    count(is_gone) AS n_removed
FROM people LEFT JOIN marked ON id = src GROUP BY id
"""
