"""Brute-force reference implementations of the graph metrics, used to verify the operators."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def neighbors(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_paths(vertices, edges):
    """Return all shortest paths, keyed by (source, target)."""
    adjacency, paths_by_pair = neighbors(edges), {}
    for source in vertices:
        frontier = {source: [(source,)]}
        while frontier:
            paths_by_pair.update(
                {(source, target): paths for target, paths in frontier.items()}
            )
            next_frontier = defaultdict(list)
            for vertex, paths in frontier.items():
                for neighbor in adjacency[vertex]:
                    if (source, neighbor) not in paths_by_pair:
                        next_frontier[neighbor] += [(*path, neighbor) for path in paths]
            frontier = next_frontier
    return paths_by_pair


def distances(vertices, edges):
    adjacency, hops_by_pair = neighbors(edges), {}
    for source in vertices:
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            hops_by_pair.update({(source, target): hops for target in frontier})
            visited |= frontier
            frontier, hops = (
                set().union(*(adjacency[vertex] for vertex in frontier)) - visited,
                hops + 1,
            )
    return hops_by_pair


def components(vertices, edges):
    component_ids = {vertex: vertex for vertex in vertices}
    for source, target in distances(vertices, edges):
        component_ids[source] = min(component_ids[source], target)
    return component_ids


def edge_credits(sources, edges):
    """Return the fraction of each ordered pair's shortest paths that pass through each edge."""
    path_fractions = Counter()
    for pair, paths in shortest_paths(sources, edges).items():
        for path in paths:
            for edge in pairwise(path):
                path_fractions[(*pair, *sorted(edge))] += Fraction(1, len(paths))
    return path_fractions


def betweenness(sources, edges):
    scores = Counter()
    for (_, _, src, dst), credit in edge_credits(sources, edges).items():
        scores[src, dst] += credit / 2
    return scores


def labels(vertices, edges, iterations=5):
    adjacency, vertex_labels = neighbors(edges), {vertex: vertex for vertex in vertices}
    for _ in range(iterations):
        votes = {
            vertex: Counter(vertex_labels[neighbor] for neighbor in adjacency[vertex])
            for vertex in vertices
        }
        vertex_labels = {
            vertex: max(sorted(counts), key=counts.get, default=vertex)
            for vertex, counts in votes.items()
        }
    return vertex_labels


def modularity(edges, community_ids):
    n_internal_edges = sum(community_ids[a] == community_ids[b] for a, b in edges)
    degree_sums = Counter(community_ids[vertex] for edge in edges for vertex in edge)
    return Fraction(n_internal_edges, len(edges)) - sum(
        Fraction(n, 2 * len(edges)) ** 2 for n in degree_sums.values()
    )


def best_partition(vertices, edges):
    """Return (id, component, community) rows for each component's highest-modularity Girvan-Newman partition."""
    component_ids = components(vertices, edges)
    community_ids = dict(component_ids)
    for component in {component_ids[a] for a, _ in edges}:
        members = [vertex for vertex in vertices if component_ids[vertex] == component]
        component_edges = remaining = [
            edge for edge in edges if component_ids[edge[0]] == component
        ]
        partitions = [components(members, component_edges)]
        while remaining:
            scores = betweenness(members, remaining)
            remaining = [
                edge for edge in remaining if scores[edge] < max(scores.values())
            ]
            partitions.append(components(members, remaining))
        modularities = [
            modularity(component_edges, partition) for partition in partitions
        ]
        community_ids.update(partitions[modularities.index(max(modularities))])
    return [
        (vertex, component_ids[vertex], community_ids[vertex]) for vertex in vertices
    ]


def greedy_modularity(edges):
    """Return the modularity reached by repeatedly merging the two communities with the largest modularity gain."""
    community_ids = {vertex: vertex for edge in edges for vertex in edge}
    while True:
        degree_sums = Counter(
            community_ids[vertex] for edge in edges for vertex in edge
        )
        cut_sizes = Counter(
            tuple(sorted((community_ids[a], community_ids[b])))
            for a, b in edges
            if community_ids[a] != community_ids[b]
        )
        merges = [
            (degree_sums[a] * degree_sums[b] - 2 * len(edges) * n, a, b)
            for (a, b), n in cut_sizes.items()
        ]
        loss, a, b = min(merges, default=(0, None, None))
        if loss >= 0:
            return modularity(edges, community_ids)
        community_ids = {
            vertex: a if community == b else community
            for vertex, community in community_ids.items()
        }


def pagerank(vertices, weighted_edges, damping=0.85):
    n = len(vertices)
    vertex_index = {vertex: index for index, vertex in enumerate(vertices)}
    weights = np.zeros((n, n))
    for a, b, weight in weighted_edges:
        weights[vertex_index[a], vertex_index[b]] = weights[
            vertex_index[b], vertex_index[a]
        ] = weight
    weights[:, ~weights.any(axis=0)] = 1
    ranks = np.linalg.solve(
        np.eye(n) - damping * weights / weights.sum(axis=0), np.ones(n)
    )
    return dict(zip(vertices, ranks / ranks.sum()))


def item_sets(cells):
    items_by_member = defaultdict(set)
    for member, item in cells:
        items_by_member[member].add(item)
    return items_by_member


def co_rating_weights(cells):
    items = item_sets(cells)
    return {
        (a, b): len(items[a] & items[b])
        for a, b in combinations(sorted(items), 2)
        if items[a] & items[b]
    }
