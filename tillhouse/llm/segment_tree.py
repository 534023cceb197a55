"""A segment tree of character and token counts over the segments of a single text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHARACTERS, TOKENS = 0, 1

_COUNT_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class SegmentTree:
    """A tree stored in ``sums``: row 1 is the root, row ``n`` has children ``2n`` and ``2n + 1``, leaves come last."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from rows of character and token counts, padded with empty leaves to a power of two."""
        num_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * num_leaves, 2), _COUNT_DTYPE))
        tree.replace(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        """Deserialize a tree from the output of :meth:`to_bytes`."""
        return cls(np.frombuffer(data, _COUNT_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize all sums as little-endian 32-bit integers."""
        return self.sums.tobytes()

    @property
    def leaves(self) -> np.ndarray:
        """The character and token counts of each segment, in order."""
        return self.sums[len(self.sums) // 2 :]

    @property
    def tokens(self) -> int:
        """The total token count of the text."""
        return self.sums.item(1, TOKENS)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character ``position``, clamped to the text."""
        position = max(min(position, self.sums.item(1, CHARACTERS) - 1), 0)
        node = 1
        start = 0
        num_leaves = len(self.sums) // 2
        while node < num_leaves:
            node *= 2
            left_chars = self.sums.item(node, CHARACTERS)
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - num_leaves, start, start + self.sums.item(node, CHARACTERS)

    def replace(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite leaves starting at index ``first_leaf`` and recompute only their ancestors."""
        low = len(self.sums) // 2 + first_leaf
        high = low + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self.sums[low:high])
