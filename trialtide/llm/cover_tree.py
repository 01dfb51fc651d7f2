"""A cover tree (Beygelzimer et al. 2006) over integer points for the k-means assignment step.

Each node uses one of its points as its centre and shares that centre with its first child. The
children cover the node at the next lower scale, and their centres are separated by more than that
scale. A node's points are contiguous in tree order, so prefix sums give their total in constant
time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trialtide.llm.text_arrays import sizes_to_offsets, segment_positions

LEAF_POINTS = 16
# Ratio between consecutive scales. A small ratio keeps the branching factor low.
SCALE_RATIO = 1.3

NODE_TYPE = np.dtype(
    [("start", "<i4"), ("size", "<i4"), ("n_children", "<i4"), ("radius", "<f8")]
)

# Relative margin required to assign a whole subtree, to allow for rounding in square roots.
_ROUNDING_TOLERANCE = 1e-12


class Assignment(NamedTuple):
    """Point ranges with their nearest centroids, and the number of points compared individually."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    n_compared: int


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact pairwise squared distances between points and centroids."""
    return (
        _squared_norms(points)[:, None]
        + _squared_norms(centroids)
        - 2 * (points @ centroids.T)
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts, sizes) + segment_positions(sizes)


def _assign_cover_centres(
    points: np.ndarray, groups: np.ndarray, sq_radii: np.ndarray
) -> np.ndarray:
    """Return the index of the centre that covers each point within its group's squared radius.

    Centres are chosen greedily in all groups at once: the first uncovered point becomes the next.
    """
    centres = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
        centre_idx = np.repeat(group_starts, np.diff(group_starts, append=len(groups)))
        centres[uncovered] = uncovered[centre_idx]
        remaining = np.flatnonzero(
            _squared_norms(points - points.take(centre_idx, axis=0)) > sq_radii[groups]
        )
        points = points.take(remaining, axis=0)
        groups = groups[remaining]
        uncovered = uncovered[remaining]
    return centres


class CoverTree(NamedTuple):
    """The `points` in tree order, their original indices in `rows`, and `nodes` in level order."""

    points: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> CoverTree:
        """Split nodes breadth-first until each leaf fits `leaf_points` or holds only duplicates."""
        rows, levels = np.arange(len(points)), []
        starts = np.zeros(1, np.int64)
        sizes = np.array([len(points)])
        while len(starts):
            members = _expand_ranges(starts, sizes)
            sq_distances = _squared_norms(
                points[rows[members]] - points[rows[np.repeat(starts, sizes)]]
            )
            radii = np.sqrt(
                np.maximum.reduceat(sq_distances, sizes_to_offsets(sizes)[:-1])
            )
            should_split = (sizes > leaf_points) & (radii > 0)
            log_radii = np.log(np.maximum(radii, 1)) / np.log(SCALE_RATIO)
            scales = SCALE_RATIO ** np.floor(log_radii - 0.5)

            groups = np.repeat(np.arange(len(starts)), sizes * should_split)
            members = members[np.repeat(should_split, sizes)]
            centres = _assign_cover_centres(points[rows[members]], groups, scales**2)
            rows[members] = rows[members[np.argsort(centres, kind="stable")]]
            centres, child_sizes = np.unique(centres, return_counts=True)

            n_children = np.bincount(groups[centres], minlength=len(starts))
            levels.append(
                np.rec.fromarrays((starts, sizes, n_children, radii), NODE_TYPE)
            )
            starts = members[sizes_to_offsets(child_sizes)[:-1]]
            sizes = child_sizes
        return cls(points[rows], rows, np.concatenate(levels))

    def assign(self, centroids: np.ndarray) -> Assignment:
        """Assign each point to its nearest centroid, breaking ties by lowest index.

        If the second nearest centroid is more than two radii further from a node's centre than the
        nearest, the whole subtree can be assigned by the triangle inequality. Only the remaining
        nodes are expanded, and only points in ambiguous leaves are compared individually.
        """
        # Deduplicate centroids: a duplicate is never selected and would make every node ambiguous.
        unique_idx = np.sort(np.unique(centroids, axis=0, return_index=True)[1])
        centroids = centroids[unique_idx]
        nodes = self.nodes
        first_children = 1 + sizes_to_offsets(nodes["n_children"])
        frontier = np.zeros(1, np.int64)
        assigned = []
        nearest = []
        leaves = []
        while len(frontier):
            sq_distances = squared_distances(
                self.points[nodes["start"][frontier]], centroids
            )
            distances = np.sqrt(np.sort(sq_distances, axis=1)[:, :2])
            radii = nodes["radius"][frontier]
            can_prune = distances[:, -1] > (distances[:, 0] + 2 * radii) * (
                1 + _ROUNDING_TOLERANCE
            )
            can_prune |= (radii == 0) | (len(centroids) == 1)
            assigned.append(nodes[frontier[can_prune]])
            nearest.append(sq_distances[can_prune].argmin(axis=1))
            ambiguous = frontier[~can_prune]
            n_children = nodes["n_children"][ambiguous]
            leaves.append(nodes[ambiguous[n_children == 0]])
            frontier = _expand_ranges(first_children[ambiguous], n_children)

        assigned = np.concatenate(assigned)
        leaves = np.concatenate(leaves)
        leaf_point_idx = _expand_ranges(leaves["start"], leaves["size"])
        nearest.append(
            squared_distances(self.points[leaf_point_idx], centroids).argmin(axis=1)
        )
        return Assignment(
            np.concatenate((assigned["start"], leaf_point_idx)),
            np.concatenate((assigned["size"], np.ones_like(leaf_point_idx))),
            unique_idx[np.concatenate(nearest)],
            len(leaf_point_idx),
        )

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: its point count, then the points' componentwise sum."""
        starts, sizes, nearest, _ = self.assign(centroids)
        prefix_sums = np.zeros((len(self.points) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=prefix_sums[1:])
        range_totals = np.column_stack(
            (sizes, prefix_sums[starts + sizes] - prefix_sums[starts])
        )
        totals = np.zeros((len(centroids), range_totals.shape[1]), np.int64)
        np.add.at(totals, nearest, range_totals)
        return totals

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, in input order."""
        starts, sizes, nearest, _ = self.assign(centroids)
        point_idx = _expand_ranges(starts, sizes)
        labels = np.repeat(nearest, sizes)
        input_order = np.argsort(self.rows[point_idx])
        return (
            labels[input_order],
            _squared_norms(self.points[point_idx] - centroids[labels])[input_order],
        )
