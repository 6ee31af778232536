"""DuckDB reference queries for the community detection jobs on the social graph."""

from reelgraph.plans import graph_sql
from reelgraph.plans.social_paths_sql import BETWEENNESS_CTE
from reelgraph.plans.social_sql import FRIENDS_CTE

_LABELS_CTE = f"{FRIENDS_CTE}, {graph_sql.labels('friend')}"
_CUT_CTE = f"{BETWEENNESS_CTE}, {graph_sql.cut('friend', 'rest')}, {graph_sql.labels('friend')}, {graph_sql.labels('rest')}"

LABELS = f"{_LABELS_CTE} SELECT * FROM friend_labels"

COMMUNITY_LINKS = f"""{_LABELS_CTE}
SELECT least(a.label, b.label) AS label_a, greatest(a.label, b.label) AS label_b, count(*) AS n_edges
FROM friend_edges JOIN friend_labels a ON a.id = src JOIN friend_labels b ON b.id = dst GROUP BY ALL
"""

COMMUNITIES_AFTER_CUT = f"""{_CUT_CTE}
SELECT id, component, size AS component_size, label FROM rest_components JOIN rest_labels USING (id)
"""

SIZES_AFTER_CUT = f"""{_CUT_CTE}
SELECT component, size, row_number() OVER (ORDER BY size DESC, component) AS position
FROM rest_components WHERE id = component
"""


def _stage_counts_sql(stage: str, graph: str) -> str:
    return f"""
SELECT '{stage}' AS stage, (SELECT count(*) FROM {graph}_edges) AS n_edges,
    (SELECT count(DISTINCT component) FROM {graph}_components) AS n_components,
    (SELECT count(DISTINCT label) FROM {graph}_labels) AS n_communities
"""


def _remove_top_edges_cte(graph: str, pruned_graph: str) -> str:
    return f"""
{pruned_graph}_vertices AS (
    SELECT id FROM people
), {pruned_graph}_edges AS MATERIALIZED (
    SELECT src, dst FROM {graph}_scores JOIN {graph}_components ON id = src
    QUALIFY betweenness < max(betweenness) OVER (PARTITION BY component) * (1 - 1e-9)
), {graph_sql.components(pruned_graph)}"""


def _hierarchy_level_sql(round_no: int, graph: str) -> str:
    return f"SELECT id, {round_no} AS round_no, degree, component FROM {graph}_degrees JOIN {graph}_components USING (id)"


COMMUNITY_COUNTS = f"{_CUT_CTE} {_stage_counts_sql('uncut', 'friend')} UNION ALL {_stage_counts_sql('cut', 'rest')}"

MODULARITIES = f"{_CUT_CTE} {graph_sql.modularities('friend', 'rest')}"

HIERARCHY = f"""{BETWEENNESS_CTE},
{_remove_top_edges_cte("friend", "once")}, {graph_sql.betweenness("once")},
{_remove_top_edges_cte("once", "twice")}, {graph_sql.betweenness("twice")},
{_remove_top_edges_cte("twice", "thrice")}
{_hierarchy_level_sql(1, "once")} UNION ALL {_hierarchy_level_sql(2, "twice")} UNION ALL {_hierarchy_level_sql(3, "thrice")}
"""
