"""Executor-side helpers for hashing, segmenting and compressing integer arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values."""
    offsets = run_offsets(values).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(values[start]), slice(start, end)


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode values (inverse of ``cumsum``). Sorted input gives small, compressible deltas."""
    return np.diff(values, prepend=0)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays into one binary value.

    Each shuffled row costs tens of bytes, so one row per word of a corpus is too expensive.
    Values are split into byte planes before compression, bringing their size close to their entropy.
    """
    arrays = [np.asarray(array).astype("<u8") for array in arrays]
    byte_widths = [
        (int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays
    ]
    header = np.array([len(arrays), *map(len, arrays), *byte_widths], "<u4")
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [compressor.compress(header.tobytes())]
    for array, width in zip(arrays, byte_widths):
        for plane in array.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`pack` into signed 64-bit integer arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    n_arrays = int.from_bytes(data[:4], "little")
    lengths, byte_widths = (
        np.frombuffer(data, "<u4", 2 * n_arrays, 4).reshape(2, n_arrays).tolist()
    )
    arrays, offset = [], 4 + 8 * n_arrays
    for length, width in zip(lengths, byte_widths):
        array = np.zeros(length, "<i8")
        for plane in array.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(array)
    return arrays


def unpack_each(column: pa.Array | pa.ChunkedArray) -> Iterator[list[np.ndarray]]:
    """Unpack a column's values one at a time, skipping nulls."""
    return (unpack(value.as_py()) for value in column if value.is_valid)
