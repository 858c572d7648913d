"""In-memory part of a nearest-neighbour index: balanced centroids and their proximity graph.

All vectors are unit-normalized, and distances are cosine distances (1 - cosine similarity).
Searches are vectorized over a batch of queries, with a few array operations per traversal step.
"""

import numpy as np

from stationqc.llm import arrays

_PAIR_BATCH_SIZE = 2**12
_ROW_BATCH_SIZE = 256
_SPLIT_PASSES = 8
_BEAM_WIDTH = 16


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of `num_clusters` equal-sized clusters found by recursive bisection."""
    if num_clusters == 1:
        vector_sum = sample.sum(axis=0)
        norm = np.linalg.norm(vector_sum)
        return (vector_sum / norm if norm > 1e-9 else sample[0])[None]
    num_left_clusters = num_clusters // 2
    split_index = len(sample) * num_left_clusters // num_clusters
    direction = sample[0] - sample.mean(axis=0)
    for _ in range(_SPLIT_PASSES):
        order = np.argsort(sample @ direction, kind="stable")
        left = sample[order[:split_index]]
        right = sample[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, num_left_clusters),
            fit_balanced_centroids(right, num_clusters - num_left_clusters),
        ]
    )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows. Equal pairs give bitwise-identical results."""
    products = np.empty(len(left_rows))
    for start in range(0, len(left_rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products


class CentroidGraph:
    """Undirected graph linking each centroid to its nearest neighbours and a few distant nodes.

    Long-range edges connect centroids 1, 4, 16, ... positions apart in bisection order.
    They keep the graph connected and let a search leave any cluster in a few hops.
    """

    def __init__(self, centroids: np.ndarray, degree: int = 12):
        self.centroids = centroids
        nodes = np.arange(len(centroids))
        knn_blocks = [
            np.argsort(-block @ centroids.T, axis=1, kind="stable")[
                :, : degree + 1
            ].copy()
            for block in np.split(centroids, nodes[_ROW_BATCH_SIZE::_ROW_BATCH_SIZE])
        ]
        long_range_targets = np.add.outer(
            nodes, 4 ** np.arange((len(nodes).bit_length() + 1) // 2)
        ) % len(nodes)
        targets = np.hstack([np.vstack(knn_blocks), long_range_targets])
        edges = np.column_stack([np.repeat(nodes, targets.shape[1]), targets.ravel()])
        edges = np.unique(np.vstack([edges, edges[:, ::-1]]), axis=0)
        self._offsets = np.searchsorted(edges[:, 0], np.arange(len(nodes) + 1))
        self._neighbours = edges[:, 1]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's approximate nearest centroids and distances, using beam search."""
        beam_width = min(_BEAM_WIDTH, len(self.centroids))
        entry_points = np.arange(beam_width) * len(self.centroids) // beam_width
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, entry_points] = True
        nodes = np.tile(entry_points, (len(vectors), 1))
        distances = 1 - vectors @ self.centroids[entry_points].T
        expanded = np.zeros(nodes.shape, bool)
        while len(rows := np.flatnonzero(~expanded.all(axis=1))):
            best = np.where(expanded[rows], np.inf, distances[rows]).argmin(axis=1)
            expanded[rows, best] = True
            new_rows, new_nodes, new_distances = self._step(
                vectors, rows, nodes[rows, best], visited
            )
            # Merge each row's beam with its new candidates and keep the `beam_width` nearest.
            row_indices = np.searchsorted(rows, new_rows)
            col_indices = (
                beam_width
                + np.arange(len(new_rows))
                - np.searchsorted(new_rows, new_rows)
            )
            padding = (0, 0), (0, col_indices.max(initial=beam_width) + 1 - beam_width)
            merged_nodes = np.pad(nodes[rows], padding)
            merged_expanded = np.pad(expanded[rows], padding)
            merged_distances = np.pad(distances[rows], padding, constant_values=np.inf)
            (
                merged_nodes[row_indices, col_indices],
                merged_distances[row_indices, col_indices],
            ) = (new_nodes, new_distances)
            top_k = (
                np.arange(len(rows))[:, None],
                merged_distances.argsort(axis=1, kind="stable")[:, :beam_width],
            )
            nodes[rows], distances[rows] = merged_nodes[top_k], merged_distances[top_k]
            expanded[rows] = merged_expanded[top_k]
        return nodes, distances

    def within(
        self, vectors: np.ndarray, start_nodes: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, centroid) indices reachable from `start_nodes` without leaving the radius."""
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        rows = np.repeat(np.arange(len(vectors)), start_nodes.shape[1])
        nodes = start_nodes.ravel()
        reachable = np.zeros_like(visited)
        while len(rows):
            rows, nodes, distances = self._step(vectors, rows, nodes, visited)
            in_radius = distances <= radii[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
            reachable[rows, nodes] = True
        return np.nonzero(reachable)

    def _step(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        visited: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark unvisited `nodes` and neighbours as visited; return their row, node and distance."""
        degrees = np.diff(self._offsets)[nodes]
        neighbours = self._neighbours[
            arrays.concat_ranges(self._offsets[nodes], degrees)
        ]
        flat_indices = (
            np.concatenate([np.repeat(rows, degrees), rows]) * visited.shape[1]
        )
        flat_indices += np.concatenate([neighbours, nodes])
        flat_indices = np.sort(flat_indices[~visited.ravel()[flat_indices]])
        rows, nodes = np.divmod(
            flat_indices[arrays.run_start_mask(flat_indices)], visited.shape[1]
        )
        visited[rows, nodes] = True
        return (
            rows,
            nodes,
            1 - paired_dot_products(vectors, rows, self.centroids, nodes),
        )
