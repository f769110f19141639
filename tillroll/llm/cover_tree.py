"""Cover trees over integer vectors, with dual-tree maximum inner product search (MIPS).

Each node is centred on one of its points and has a radius covering all of them. For a query node with centre q and
radius r, and a data node with centre d and radius s, every pair scores at most ``q.d + r|d| + s|q| + rs`` (Curtin and
Ram, 2014). The node pair is pruned if this upper bound is below the lowest k-th score among those queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.runs import run_offsets, positions_in_runs, concat_ranges

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_SCALE_BASE = 1.3
_MAX_CHILDREN = 64
# Bounds are computed in floating point and widened by this relative tolerance so that rounding never prunes a tie.
_TOLERANCE = 1e-9
_FIRST_STEP_POINTS = 256
_MAX_STEP_SCORES = 1_000_000


class Balls(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray

    def bounds(self, data: Balls) -> np.ndarray:
        """Return an upper bound on the inner product for each pair of a query ball in ``self`` and a data ball."""
        query_norms = np.linalg.norm(self.centres, axis=1)
        data_norms = np.linalg.norm(data.centres, axis=1)
        max_norm_products = np.outer(query_norms + self.radii, data_norms + data.radii)
        slack = max_norm_products * (1 + _TOLERANCE) - np.outer(query_norms, data_norms)
        return np.maximum(
            padded_inner_products(self.centres, data.centres) + slack, LOWEST
        )


class CoverTree(NamedTuple):
    """An array-backed cover tree. Each node's points are stored contiguously, as are sibling nodes."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
        """Build the tree top-down, splitting until each leaf has at most ``leaf_size`` points or only duplicates."""
        float_points = points.astype(np.float64)
        order = np.arange(len(points))
        nodes, node_records = [(0, 0, len(points))], []
        for centre, start, size in nodes:
            members = order[start : start + size].copy()
            offsets = float_points[members] - float_points[centre]
            radius = np.sqrt(np.square(offsets).sum(axis=1).max())
            first_child = len(nodes)
            if size > leaf_size and radius > 0:
                centre_indices, cells = _select_centres(
                    offsets, radius / _SCALE_BASE, leaf_size
                )
                order[start : start + size] = members[np.argsort(cells, kind="stable")]
                cell_sizes = np.bincount(cells)
                nodes += zip(
                    [centre, *members[centre_indices]],
                    start + run_offsets(cell_sizes)[:-1],
                    cell_sizes,
                    strict=True,
                )
            node_records.append(
                (
                    float_points[centre],
                    radius,
                    start,
                    size,
                    first_child,
                    len(nodes) - first_child,
                )
            )
        return cls(
            ids[order], points[order], *map(np.array, zip(*node_records, strict=True))
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def balls(self, nodes: np.ndarray) -> Balls:
        return Balls(self.centres[nodes], self.radii[nodes])

    def outline(self, min_nodes: int) -> np.ndarray:
        """Return nodes that partition the points, expanding the widest until there are ``min_nodes`` or only leaves."""
        nodes = np.array([0])
        while len(nodes) < min_nodes and self.n_children[nodes].any():
            widest = np.argmax(self.radii[nodes] * (self.n_children[nodes] > 0))
            nodes = np.append(np.delete(nodes, widest), self.children(nodes[[widest]]))
        return nodes

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf start offset by nearest-centre descent. Nearby points get similar offsets."""
        leaf_starts = np.zeros(len(points), np.int64)
        pending = [(0, np.arange(len(points)))]
        for node, rows in pending:
            leaf_starts[rows] = self.starts[node]
            if len(children := self.children(np.array([node]))):
                centres = self.centres[children]
                nearest = (
                    np.square(centres).sum(axis=1)
                    - 2 * padded_inner_products(points[rows], centres)
                ).argmin(axis=1)
                pending += [
                    (children[index], rows[nearest == index])
                    for index in np.unique(nearest)
                ]
        return leaf_starts


def padded_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products in float64, treating the shorter vectors as zero-padded."""
    n_dims = min(left.shape[1], right.shape[1])
    return (
        left[:, :n_dims].astype(np.float64, copy=False)
        @ right[:, :n_dims].astype(np.float64, copy=False).T
    )


def _select_centres(
    offsets: np.ndarray, scale: float, leaf_size: int
) -> tuple[list[int], np.ndarray]:
    """Select centres more than ``scale`` apart, farthest first, until each cell fits that radius or can be a leaf.

    Cell 0 uses the parent's centre, at the origin. Returns the other centres' indices and each point's cell.
    """
    sq_norms = np.square(offsets).sum(axis=1)
    centre_indices = []
    cells = np.zeros(len(offsets), np.intp)
    sq_distances = sq_norms.copy()
    while len(centre_indices) + 1 < _MAX_CHILDREN:
        candidate_sq_distances = sq_distances * (np.bincount(cells)[cells] > leaf_size)
        if candidate_sq_distances.max() <= scale**2:
            break
        centre_indices.append(candidate_sq_distances.argmax())
        new_sq_distances = (
            sq_norms
            + sq_norms[centre_indices[-1]]
            - 2 * (offsets @ offsets[centre_indices[-1]])
        )
        cells[new_sq_distances < sq_distances] = len(centre_indices)
        sq_distances = np.minimum(sq_distances, new_sq_distances)
    return centre_indices, cells


class TopKSearch:
    """Track the top ``k`` points for each query in a tree, across all data trees visited so far."""

    def __init__(self, queries: CoverTree, k: int, exclude_own_id: bool):
        self._queries = queries
        self._k = k
        self._exclude_own_id = exclude_own_id
        self.scores = np.full((len(queries.ids), k), LOWEST)
        self.ids = np.full((len(queries.ids), k), HIGHEST)
        self.filled = np.zeros((len(queries.ids), k), bool)
        self.n_scored = 0

    def require(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Set these queries' pruning thresholds from k-th results found elsewhere. Call before any ``visit``."""
        self.scores[rows], self.ids[rows] = scores[:, None], ids[:, None]

    def visit(self, data: CoverTree) -> None:
        queries = self._queries
        pending = [(0, np.array([0]))]
        while pending:
            query_node, data_nodes = pending.pop()
            data_nodes = data_nodes[
                self._bounds(query_node, data, data_nodes) >= self.worst(query_node)
            ]
            is_leaf = queries.n_children[query_node] == 0
            # Expand the side with the larger radius first.
            should_expand = (data.n_children[data_nodes] > 0) & (
                is_leaf | (data.radii[data_nodes] > queries.radii[query_node])
            )
            if should_expand.any():
                pending.append(
                    (
                        query_node,
                        np.concatenate(
                            [
                                data_nodes[~should_expand],
                                data.children(data_nodes[should_expand]),
                            ]
                        ),
                    )
                )
            elif is_leaf:
                self._scan(query_node, data, data_nodes)
            elif len(data_nodes):
                pending += [
                    (child, data_nodes)
                    for child in queries.children(np.array([query_node]))
                ]

    def worst(self, query_node: int) -> float:
        """Return the lowest k-th score among a node's queries."""
        start = self._queries.starts[query_node]
        return float(
            self.scores[start : start + self._queries.sizes[query_node], -1].min()
        )

    def _bounds(
        self, query_node: int, data: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        return self._queries.balls(np.array([query_node])).bounds(
            data.balls(data_nodes)
        )[0]

    def _scan(self, query_node: int, data: CoverTree, leaves: np.ndarray) -> None:
        """Score leaves in growing batches, highest upper bound first, pruning again after each batch."""
        rows = self._queries.members(np.array([query_node]))
        bounds = self._bounds(query_node, data, leaves)
        pending = np.argsort(-bounds)
        n_points = _FIRST_STEP_POINTS
        while len(pending := pending[bounds[pending] >= self.worst(query_node)]):
            n_leaves = (
                np.searchsorted(data.sizes[leaves[pending]].cumsum(), n_points) + 1
            )
            candidates = data.members(leaves[pending[:n_leaves]])
            for chunk in np.array_split(
                candidates, 1 + len(rows) * (len(candidates) - 1) // _MAX_STEP_SCORES
            ):
                self._offer(
                    rows,
                    data.ids[chunk],
                    _exact_inner_products(
                        self._queries.points[rows], data.points[chunk]
                    ),
                )
            pending = pending[n_leaves:]
            n_points = 4 * n_points

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_scored += scores.size
        kth_scores = self.scores[rows, -1:]
        kth_ids = self.ids[rows, -1:]
        is_candidate = (scores > kth_scores) | (
            (scores == kth_scores) & (ids <= kth_ids)
        )
        if self._exclude_own_id:
            is_candidate &= ids != self._queries.ids[rows, None]
        existing = np.nonzero(self.filled[rows])
        candidates = np.nonzero(is_candidate)
        query_indices = np.concatenate([existing[0], candidates[0]])
        all_scores = np.concatenate([self.scores[rows][existing], scores[candidates]])
        all_ids = np.concatenate([self.ids[rows][existing], ids[candidates[1]]])
        ranks = positions_in_runs(np.bincount(query_indices))
        top_k = np.lexsort([all_ids, ~all_scores, query_indices])[ranks < self._k]
        slots = rows[query_indices[top_k]], ranks[ranks < self._k]
        self.scores[slots], self.ids[slots], self.filled[slots] = (
            all_scores[top_k],
            all_ids[top_k],
            True,
        )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products clipped to int64, using float64 when lossless and Python integers otherwise."""
    n_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :n_dims], right[:, :n_dims]
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    if n_dims * max_abs[0] * max_abs[1] < 2**53:
        return padded_inner_products(left, right).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, LOWEST, HIGHEST
    ).astype(np.int64)
