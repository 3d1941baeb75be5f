"""Find and hash the words of many texts at once, inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_SIZE = 4 * 2**20

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Words:
    """The words of some texts, numbered consecutively, as byte ranges of one buffer.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        inside = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        changes = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = changes[0::2] + 1
        self.ends = changes[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix_hash((lengths + (seed << 32)).view(np.uint64))
        unfinished = slice(None)
        for done in range(0, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS.take(lengths[unfinished] - done, mode="clip")
            part = eight_bytes[self.starts[unfinished] + done] & mask
            hashes[unfinished] = _mix_hash(hashes[unfinished] ^ part)
            unfinished = np.flatnonzero(lengths > done + 8)
        for word in unfinished:
            spelling = self.data[self.starts[word] : self.ends[word]]
            hashes[word] = xxhash.xxh3_64_intdigest(spelling, seed)
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each run of ``width`` words in one text, and each text's bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), offsets(counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, built by doubling."""
    for step in doubling_steps(width):
        hashes = (
            hashes[:-step] * _FIRST_MULTIPLIER + hashes[step:]
        ) * _SECOND_MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Shifts by which a window of one value, combined with itself, grows to ``width`` values."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def block_slices(values: pa.Array, size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Cut texts or lists into runs of about ``size`` bytes or items. No value is split."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    numbers = offsets(measure(values).fill_null(0).to_numpy())[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(values)]
    return map(slice, cuts, cuts[1:])


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_bounds(lists: pa.Array) -> np.ndarray:
    """The ``offsets`` of some lists among all their items. A null list has none."""
    return offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]``, for each ``i`` in turn."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(offsets(values)[bounds])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))
