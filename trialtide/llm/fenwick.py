"""A Fenwick tree (Fenwick 1994) with multiple counts per block and vectorized queries."""

import numpy as np


class FenwickTree:
    """Prefix sums of a table with one row of non-negative counts per block.

    Node `i` (1-based) stores the sums of the `i & -i` blocks ending at block `i`.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self._nodes = np.vstack((np.zeros((1, counts.shape[1]), np.int64), counts))
        self._steps = [
            1 << level for level in reversed(range(len(counts).bit_length()))
        ]
        for step in reversed(self._steps):
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums for each 0-based block index."""
        sums = np.zeros((len(blocks), self._nodes.shape[1]), np.int64)
        while blocks.any():
            sums += self._nodes[blocks]
            blocks = blocks & (blocks - 1)
        return sums

    def descend(self, column: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block containing each rank in `column` and its exclusive prefix sums.

        Uses binary lifting. Ranks are 0-based; a rank at or above the total gives the block count.
        """
        blocks = np.zeros(len(ranks), np.int64)
        sums = np.zeros((len(ranks), self._nodes.shape[1]), np.int64)
        for step in self._steps:
            node_sums = self._nodes.take(blocks + step, axis=0, mode="clip")
            can_advance = sums[:, column] + node_sums[:, column] <= ranks
            can_advance &= blocks + step < len(self._nodes)
            blocks[can_advance] += step
            sums[can_advance] += node_sums[can_advance]
        return blocks, sums
