"""Sort integer vectors along a Hilbert curve and pack them into blocks with bounding boxes.

The curve preserves spatial locality, which keeps bounding boxes small. The bounding box alone is
enough to prune centroids that cannot be nearest to any vector in the block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from tripleframe.llm.frames import block_udf
from tripleframe.storage import materialize

_CURVE_BITS = 8
_BLOCK_SCHEMA = "ids array<long>, box binary, points binary"


@dataclass(frozen=True)
class Grid:
    """Bounding box of all vectors. Coordinates are offsets from ``origin``, up to ``extent``."""

    origin: np.ndarray
    extent: int

    @staticmethod
    def around(vectors: DataFrame) -> "Grid":
        """Compute the bounding box of the ``point`` column.

        Raises ``ValueError`` if a squared distance could overflow.
        """
        components = vectors.select(posexplode("point")).groupBy("pos")
        ranges = sorted(components.agg(F.min("col"), F.max("col")).collect())
        sq_diagonal = sum((high - low) ** 2 for _, low, high in ranges)
        if sq_diagonal >= 2**63 or any(
            max(-low, high) >= 2**62 for _, low, high in ranges
        ):
            raise ValueError(
                "The vectors lie too far apart for 64-bit distances. Lower the scale"
            )
        origin = np.array([low for _, low, _ in ranges], np.int64)
        return Grid(origin, max((high - low for _, low, high in ranges), default=0))

    def points(self, lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(-1, len(self.origin)) - self.origin

    def pack(self, points: np.ndarray) -> bytes:
        return points.astype(self._cell_type).tobytes()

    def unpack(self, packed: pa.Scalar) -> np.ndarray:
        coords = np.frombuffer(packed.as_buffer(), self._cell_type)
        return coords.reshape(-1, len(self.origin)).astype(np.int64)

    @property
    def _cell_type(self) -> np.dtype:
        return np.min_scalar_type(self.extent).newbyteorder("<")


class Block(NamedTuple):
    """A matrix of ``points``, one per row, with the corners of their bounding box."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return indices of centroids that may be nearest to a point in the box, including ties."""
        gap_below = self.low - centroids
        gap_above = centroids - self.high
        min_sq_distances = _squared_norms(
            np.maximum(np.maximum(gap_below, gap_above), 0)
        )
        max_sq_distances = _squared_norms(np.minimum(gap_below, gap_above))
        return np.flatnonzero(min_sq_distances <= max_sq_distances.min())

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index."""
        candidates = self.candidates(centroids)
        if len(candidates) == 1:
            return np.repeat(candidates, len(self.points))
        return candidates[
            _squared_norms(self.points[:, None] - centroids[candidates]).argmin(1)
        ]

    def distances(self, targets: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the corresponding row of ``targets``."""
        return _squared_norms(self.points - targets)


def build_blocks(vectors: DataFrame, grid: Grid, block_size: int) -> DataFrame:
    """Pack vectors into a materialized DataFrame of blocks with ``ids``, ``box`` and ``points``.

    Requires one range shuffle. Ties are broken by id, so identical vectors can be split across
    partitions and blocks.
    """
    hilbert_key = block_udf(partial(_curve_positions, grid=grid), "binary")("point")
    sorted_vectors = (
        vectors.select(hilbert_key.alias("position"), "id", "point")
        .repartitionByRange("position", "id")
        .sortWithinPartitions("position", "id")
        .drop("position")
    )
    pack_partition = partial(_pack_blocks, grid=grid, size=block_size)
    return materialize(sorted_vectors.mapInArrow(pack_partition, _BLOCK_SCHEMA))


def unpack_blocks(batch: pa.RecordBatch, grid: Grid) -> Iterator[Block]:
    for box, points in zip(batch["box"], batch["points"]):
        yield Block(*grid.unpack(box), grid.unpack(points))


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates as big-endian bytes.

    ``bits`` is the number of bits per coordinate, at most 8. Implements the transform from
    J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(coords.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8(2**level - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


def _curve_positions(lists: pa.Array, grid: Grid) -> pa.Array:
    coords = (grid.points(lists) << _CURVE_BITS) // (grid.extent + 1)
    return pa.array(
        [key.tobytes() for key in hilbert_keys(coords, _CURVE_BITS)], pa.binary()
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], grid: Grid, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = range(0, len(batch), size)
        blocks = np.split(grid.points(batch["point"]), starts[1:])
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays([*starts, len(batch)], batch["id"]),
                "box": [
                    grid.pack(np.stack([block.min(0), block.max(0)]))
                    for block in blocks
                ],
                "points": [grid.pack(block) for block in blocks],
            }
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)
