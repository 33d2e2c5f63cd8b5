"""A robust-pruned, single-layer proximity graph over one shard's unit vectors, with vectorised batch search.

See Subramanya et al., "DiskANN" (2019), and for batch insertion Manohar et al., "ParlayANN" (2024). A graph is
a matrix with one row of neighbour indices per point, padded with -1.
"""

import numpy as np

from tickloom.llm.arrays import merge_labels, concat_ranges

ENTRY_POINTS = 8
_QUERY_BATCH_SIZE = 512
_MAX_BATCH_FLOATS = 1 << 21


def proximity_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score every point against every centroid. A higher score means the centroid is closer in Euclidean distance."""
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def fit_kmeans(points: np.ndarray, num_clusters: int, steps: int = 10) -> np.ndarray:
    """Fit k-means with Lloyd's algorithm and return the centroids, at most one per point."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:num_clusters]]
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // _MAX_BATCH_FLOATS
    )
    for _ in range(steps):
        labels = np.concatenate(
            [proximity_scores(batch, centroids).argmax(axis=1) for batch in batches]
        )
        cluster_ids, offsets, sizes = np.unique(
            np.sort(labels), return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[np.argsort(labels, kind="stable")], offsets)
            / sizes[:, None]
        )
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Select search entry points. A single medoid tends to lie among near-duplicates, which would trap every search."""
    return np.unique(
        (points @ fit_kmeans(points, ENTRY_POINTS, steps=3).T).argmax(axis=0)
    )


def to_adjacency_rows(
    sources: np.ndarray, targets: np.ndarray, num_rows: int
) -> np.ndarray:
    """Convert an edge list to a padded matrix with one row of targets per source, preserving edge order."""
    degrees = np.bincount(sources, minlength=num_rows)
    adjacency = np.full((num_rows, max(1, degrees.max())), -1)
    order = np.argsort(sources, kind="stable")
    adjacency[sources[order], concat_ranges(np.zeros_like(degrees), degrees)] = targets[
        order
    ]
    return adjacency


def _cosine_similarities(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    num_batches = 1 + len(left) * points.shape[1] // _MAX_BATCH_FLOATS
    pairs = zip(np.array_split(left, num_batches), np.array_split(right, num_batches))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", points.take(a, axis=0), points.take(b, axis=0))
            for a, b in pairs
        ]
    )


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return up to ``beam`` near neighbours per query, searching best-first until the whole beam is expanded."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    beam_nodes = np.full((len(queries), beam), -1)
    scores = np.full(beam_nodes.shape, -np.inf, np.float32)
    expanded = np.zeros(beam_nodes.shape, bool)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        row, column = np.nonzero(~visited[active[:, None], candidates])
        visited[active[row], candidates[row, column]] = True
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        new_scores[row, column] = _cosine_similarities(
            points, queries[active[row]], candidates[row, column]
        )
        top_idx = np.argpartition(-np.hstack([scores[active], new_scores]), beam - 1)[
            :, :beam
        ]
        for current, added in (
            (beam_nodes, candidates),
            (scores, new_scores),
            (expanded, np.zeros(candidates.shape, bool)),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], added]), top_idx, axis=1
            )
        frontier_scores = np.where(expanded[active], -np.inf, scores[active])
        has_frontier = frontier_scores.max(axis=1) > -np.inf
        active = active[has_frontier]
        next_slot = frontier_scores.argmax(axis=1)[has_frontier]
        expanded[active, next_slot] = True
        candidates = graph[beam_nodes[active, next_slot]]
    return np.where(scores > -np.inf, beam_nodes, -1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select neighbours by repeatedly keeping the nearest candidate and pruning those ``alpha`` times closer to it."""
    neighbours = np.full((len(nodes), degree), -1)
    for batch in np.array_split(
        np.arange(len(nodes)),
        1 + candidates.size * points.shape[1] // _MAX_BATCH_FLOATS,
    ):
        candidate_ids = candidates[batch]
        rows = np.arange(len(batch))
        vectors = points[candidate_ids]
        # For unit vectors, 1 - cosine is half the squared distance.
        distances = 1 - (vectors @ points[nodes[batch], :, None])[..., 0]
        distances[(candidate_ids < 0) | (candidate_ids == nodes[batch, None])] = np.inf
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            neighbours[batch, slot] = np.where(
                distances[rows, nearest] < np.inf, candidate_ids[rows, nearest], -1
            )
            neighbour_distances = (
                1 - (vectors @ vectors[rows, nearest, :, None])[..., 0]
            )
            distances[
                (alpha**2 * neighbour_distances <= distances)
                | (candidate_ids == candidate_ids[rows, nearest, None])
            ] = np.inf
    return neighbours


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph by inserting points in growing batches: search, prune the candidates, and add reverse edges."""
    entry_points = find_medoids(points)
    graph = np.full((len(points), degree), -1)
    pending = np.random.default_rng(0).permutation(len(points))
    batch_size = ENTRY_POINTS
    while len(pending):
        batch, pending = np.split(pending, [batch_size])
        candidates = np.hstack(
            [graph[batch], greedy_search(points, graph, entry_points, batch, beam)]
        )
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha)
        # Use column-major order so a node with many incoming edges first considers the sources that rank it highest.
        column, row = np.nonzero(graph[batch].T >= 0)
        if len(row):
            targets, target_idx = np.unique(
                graph[batch[row], column], return_inverse=True
            )
            candidates = np.hstack(
                [
                    graph[targets],
                    to_adjacency_rows(target_idx, batch[row], len(targets))[:, :degree],
                ]
            )
            graph[targets] = robust_prune(points, targets, candidates, degree, alpha)
        batch_size = min(2 * batch_size, _QUERY_BATCH_SIZE)
    return graph


def range_search(
    points: np.ndarray, graph: np.ndarray, beam: int, min_cosine: float
) -> np.ndarray:
    """Search for matches from the medoids and label each point with the lowest index in its connected component.

    After the greedy search, the beam grows to hold every point in range, and these are expanded until no new ones
    appear, so the beam width does not limit the number of matches. Matches already in the query's component are not
    expanded again, which avoids traversing a cluster of near-duplicates once per member.
    """
    entry_points = find_medoids(points)
    labels = np.arange(len(points))
    for queries in np.array_split(
        np.arange(len(points)), -(-len(points) // _QUERY_BATCH_SIZE)
    ):
        discovered, visited = np.zeros((2, len(queries), len(points) + 1), bool)
        beams = np.hstack(
            [graph[queries], greedy_search(points, graph, entry_points, queries, beam)]
        )
        discovered[np.arange(len(queries))[:, None], beams] = visited[:, -1] = True
        while len((frontier := np.nonzero(discovered & ~visited))[0]):
            visited |= discovered
            query = queries[frontier[0]]
            candidate = frontier[1]
            is_new_match = (labels[query] != labels[candidate]) & (
                _cosine_similarities(points, query, candidate) >= min_cosine
            )
            discovered[
                frontier[0][is_new_match, None], graph[candidate[is_new_match]]
            ] = True
            labels = merge_labels(labels, query[is_new_match], candidate[is_new_match])
    return labels
