"""Hierarchical navigable small world (HNSW) graph over the unit vectors of one shard.

Nodes are numbered by descending level, so each layer is a prefix of the nodes and node 0 is the
entry point. A layer is one flat array with a fixed number of neighbour slots per node. Insertions
and queries are batched so that every step is vectorized.
"""

import numpy as np

from tabflow.llm.arrays import concat_ranges, run_boundaries

NO_NODE = -1
# Number of searches that traverse the graph in one batch.
SEARCH_BATCH_SIZE = 256


def max_neighbours(level: int, degree: int) -> int:
    """Return the number of neighbour slots per node, which is doubled in the base layer."""
    return degree if level else 2 * degree


def build_layers(points: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build layers from randomly ordered points, each ``1 / degree`` the size of the one below."""
    sizes = [len(points)]
    while sizes[-1] >= degree:
        sizes.append(sizes[-1] // degree)
    layers = [
        np.full((n, max_neighbours(i, degree)), NO_NODE, np.int32)
        for i, n in enumerate(sizes)
    ]
    inserted = 1
    while inserted < len(points):
        top_level = max(level for level, size in enumerate(sizes) if size > inserted)
        new_nodes = np.arange(
            inserted, min(sizes[top_level], inserted + SEARCH_BATCH_SIZE, 2 * inserted)
        )
        nodes = _descend(points, layers[top_level + 1 :], points[new_nodes])
        for links in reversed(layers[: top_level + 1]):
            nodes, similarities = _beam_search(
                points, links, points[new_nodes], nodes, beam_width
            )
            _insert_nodes(points, links, new_nodes, nodes, similarities, degree)
        inserted += len(new_nodes)
    return layers


def search_layers(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found per query, unsorted and ``NO_NODE``-padded."""
    return _beam_search(
        points, layers[0], queries, _descend(points, layers[1:], queries), beam_width
    )[0]


def _descend(
    points: np.ndarray, upper_layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    nodes = np.zeros((len(queries), 1), np.int32)
    for links in reversed(upper_layers):
        nodes, _ = _beam_search(points, links, queries, nodes, links.shape[1])
    return nodes


def _beam_search(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's most similar open node until every node in its beam is expanded."""
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, NO_NODE] = True
    nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
    similarities = np.full(nodes.shape, -np.inf, np.float32)
    is_open = np.zeros(nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = entry_nodes
    while len(active):
        unvisited = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        scores = np.full(candidates.shape, -np.inf, np.float32)
        query_vectors = queries[active[unvisited.nonzero()[0]]]
        scores[unvisited] = np.einsum(
            "ij,ij->i", points[candidates[unvisited]], query_vectors
        )

        merged = np.hstack([similarities[active], scores])
        top_k = (
            np.arange(len(active))[:, None],
            np.argpartition(merged, -beam_width, axis=1)[:, -beam_width:],
        )
        similarities[active] = merged[top_k]
        nodes[active] = np.hstack(
            [nodes[active], np.where(unvisited, candidates, NO_NODE)]
        )[top_k]
        is_open[active] = np.hstack([is_open[active], unvisited])[top_k]

        active = active[is_open[active].any(axis=1)]
        best_open = np.where(is_open[active], similarities[active], -np.inf).argmax(
            axis=1
        )
        is_open[active, best_open] = False
        candidates = links[nodes[active, best_open]]
    return nodes, similarities


def _insert_nodes(
    points: np.ndarray,
    links: np.ndarray,
    new_nodes: np.ndarray,
    search_results: np.ndarray,
    similarities: np.ndarray,
    degree: int,
) -> None:
    """Link new nodes to neighbours from the search results or same batch, and add reverse links."""
    batch_similarities = points[new_nodes] @ points[new_nodes].T
    np.fill_diagonal(batch_similarities, -np.inf)
    merged = np.hstack([similarities, batch_similarities])
    candidates = np.hstack([search_results, np.tile(new_nodes, (len(new_nodes), 1))])
    candidates[merged == -np.inf] = NO_NODE
    nearest = np.take_along_axis(
        candidates, np.argsort(-merged)[:, : search_results.shape[1]], axis=1
    )
    links[new_nodes, :degree] = _select_diverse_neighbours(
        points, new_nodes, nearest, degree
    )

    rows, slots = (links[new_nodes] != NO_NODE).nonzero()
    sources = new_nodes[rows]
    targets = links[new_nodes[rows], slots]
    one_way = np.flatnonzero((links[targets] != sources[:, None]).all(axis=1))
    order = one_way[np.lexsort([slots[one_way], targets[one_way]])]
    bounds = run_boundaries(targets[order])
    unique_targets = targets[order][bounds[:-1]]
    counts = np.diff(bounds)
    incoming = np.full((len(unique_targets), counts.max(initial=0)), NO_NODE, np.int32)
    incoming.ravel()[
        concat_ranges(np.arange(len(unique_targets)) * incoming.shape[1], counts)
    ] = sources[order]

    max_degree = links.shape[1]
    merged = -np.sort(-np.hstack([links[unique_targets], incoming[:, :degree]]))
    links[unique_targets] = merged[:, :max_degree]
    overflow_rows = np.flatnonzero((merged[:, max_degree:] != NO_NODE).any(axis=1))
    for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
        batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
        links[unique_targets[batch]] = _select_diverse_neighbours(
            points, unique_targets[batch], merged[batch], max_degree
        )


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select neighbours with the HNSW heuristic, which preserves links out of dense clusters.

    Candidates closer to the node than to any already selected neighbour are preferred. Remaining
    slots are filled with the nearest of the other candidates.
    """
    similarities = (points[candidates] @ points[nodes][:, :, None])[:, :, 0]
    similarities[candidates == NO_NODE] = -np.inf
    by_similarity = np.arange(len(nodes))[:, None], np.argsort(-similarities)
    candidates = candidates[by_similarity]
    similarities = similarities[by_similarity]
    vectors = points[candidates]
    is_diverse = vectors @ vectors.transpose(0, 2, 1).copy() <= similarities[:, None, :]
    preferred = candidates != NO_NODE
    for rank in range(candidates.shape[1] - 1):
        remaining = slice(rank + 1, None)
        preferred[:, remaining] &= (
            is_diverse[:, rank, remaining] | ~preferred[:, rank, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(~preferred, stable=True)[:, :count], axis=1
    )
