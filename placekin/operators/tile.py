"""A pair of member blocks held in task memory as row-aligned matrices."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placekin.operators.blocks import Block, EncodedLabels, factorize_rows

# Number of matrix entries processed per comparison chunk; small enough to fit in the CPU cache.
VALUES_PER_CHUNK = 65_536


@dataclass(frozen=True)
class Tile:
    """The value matrices of two blocks, with one column per member and NaN for missing values.

    Attributes:
        context: The group key and any other columns joined to the group's blocks.
        axes: The labels of the matrix rows, by axis.
        is_diagonal: Whether both sides are the same block.
    """

    context: Mapping[str, pa.Scalar]
    axes: Mapping[str, EncodedLabels]
    left_members: pa.Array
    right_members: pa.Array
    left: np.ndarray
    right: np.ndarray
    is_diagonal: bool

    @classmethod
    def diagonal(cls, block: Block, context: Mapping[str, pa.Scalar]) -> Self:
        """Build a tile that compares a block with itself."""
        return cls(
            context,
            block.axes,
            block.members,
            block.members,
            block.matrix,
            block.matrix,
            is_diagonal=True,
        )

    @classmethod
    def of(cls, left: Block, right: Block, context: Mapping[str, pa.Scalar]) -> Self:
        """Build a tile by aligning two blocks on the union of their rows, filling missing rows with NaN."""
        axes, indices = factorize_rows(
            {
                axis: labels.followed_by(right.axes[axis])
                for axis, labels in left.axes.items()
            }
        )
        matrices = []
        for block, row_indices in zip(
            (left, right), np.split(indices, [len(left.matrix)])
        ):
            matrices.append(np.full((indices.max() + 1, len(block.members)), np.nan))
            matrices[-1][row_indices] = block.matrix
        return cls(
            context, axes, left.members, right.members, *matrices, is_diagonal=False
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The left and right member counts."""
        return len(self.left_members), len(self.right_members)

    def only(self, row_mask: np.ndarray) -> Self:
        """Return the tile filtered to the matrix rows where ``row_mask`` is true."""
        axes = {axis: labels.only(row_mask) for axis, labels in self.axes.items()}
        return replace(
            self, axes=axes, left=self.left[row_mask], right=self.right[row_mask]
        )

    def _rows_by_label(self, axis: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = self.axes[axis].codes
        counts = np.bincount(codes)
        return np.argsort(codes, kind="stable"), np.cumsum(counts) - counts, counts

    def any_by_label(self, axis: str, mask: np.ndarray) -> np.ndarray:
        """Reduce ``mask`` with logical OR from one row per matrix row to one row per label of ``axis``."""
        row_order, starts, _ = self._rows_by_label(axis)
        return np.logical_or.reduceat(mask[row_order], starts)

    def has_label(self, axis: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a label-by-member mask for each side, true where the member has a value for the label."""
        return self.any_by_label(axis, ~np.isnan(self.left)), self.any_by_label(
            axis, ~np.isnan(self.right)
        )

    def stacks(self, axis: str) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield both sides in chunks of labels, as one NaN-padded matrix per label of ``axis``."""
        row_order, starts, counts = self._rows_by_label(axis)
        n_left, n_right = self.shape
        chunk_size = max(
            1,
            VALUES_PER_CHUNK
            // max(n_left * n_right, (n_left + n_right) * counts.max()),
        )
        for chunk_start in range(0, len(counts), chunk_size):
            label_slice = slice(chunk_start, chunk_start + chunk_size)
            offsets = np.arange(counts[label_slice].max())
            padding_mask = offsets >= counts[label_slice, None]
            row_indices = row_order.take(
                starts[label_slice, None] + offsets, mode="clip"
            )
            left = self.left[row_indices]
            right = self.right[row_indices]
            left[padding_mask] = right[padding_mask] = np.nan
            yield label_slice, left, right

    def once(self, pair_mask: np.ndarray) -> np.ndarray:
        """Deduplicate symmetric pairs in a left-by-right mask by keeping the upper triangle on diagonal tiles."""
        return np.triu(pair_mask) if self.is_diagonal else pair_mask

    def is_self_pair(self) -> np.ndarray:
        """Return a left-by-right mask that is true where both sides are the same member."""
        match_indices = (
            pc.index_in(self.left_members, self.right_members).fill_null(-1).to_numpy()
        )
        return match_indices[:, None] == np.arange(len(self.right_members))

    def name_pairs(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> dict[str, pa.Array]:
        """Return the ``member`` and ``partner`` output columns for the given pair indices."""
        return {
            "member": self.left_members.take(left_indices),
            "partner": self.right_members.take(right_indices),
        }
