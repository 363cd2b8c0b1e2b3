"""Utilities for ragged ranges, run detection and hashing on flat arrays."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64s so each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_A
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_B
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def split_intervals(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split intervals into chunks of up to ``max_length``; return interval ids, starts and ends."""
    n_chunks = -((starts - ends) // max_length)
    interval_ids = segment_ids(n_chunks)
    chunk_starts = starts[interval_ids] + concat_ranges(0, n_chunks) * max_length
    return (
        interval_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_length, ends[interval_ids]),
    )


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a binary or string column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class RollingHash:
    """Polynomial rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverse_powers = _powers(1 << max(19, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one hash per span. Equal spans have equal hashes, even across sequences."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        return mix64(sums + (ends - starts).astype(np.uint64) * MIX_A)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
