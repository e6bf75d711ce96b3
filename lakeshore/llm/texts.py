"""Vectorised NumPy operations on the bytes and words of a text column."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    iter_runs,
)
from lakeshore.operators.frames import with_columns_evaluated_once

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, padded with eight trailing spaces.

    Each text is prefixed with a space, whose offset is stored in ``bounds``.
    """

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow column, treating nulls as empty strings."""
        encoded = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return cls(
            b" ".join([b"", *encoded, b" " * 7]), lengths_to_offsets(lengths + 1)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBuffer(self.data.lower(), self.bounds)

    def outside(self, separators: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are not separators."""
        table = bytes(byte not in separators for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, separators: bytes) -> WordSpans:
        """Split the texts into words on ``separators``, which must include the space character."""
        in_word = self.outside(separators)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        return WordSpans(
            self,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, self.bounds),
        )

    def peek(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``texts``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        hashes = mix64(self.texts.peek(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = self.texts.peek(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(chunks + mix64(offsets)))
        return mix64(hashes)


def iter_slices(column: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list column into row slices with a total length of about ``target_size`` each.

    Struct columns are measured by their first field.
    """
    if pa.types.is_struct(column.type):
        column = column.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    lengths = length_fn(column).fill_null(0).to_numpy()
    return (
        row_slice
        for _, row_slice in iter_runs(
            lengths_to_offsets(lengths + 1)[:-1] // target_size
        )
    )


def map_slices(
    column: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    data_type: str,
) -> Column:
    """Map a column slice by slice in an Arrow UDF, calling ``make_mapper`` once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield mapper(batch[row_slice])
        # Python workers are reused, so Arrow's memory pool would otherwise stay at its peak size.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, data_type)(column)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    temp_column = f"result_{uuid.uuid4().hex}"
    df = with_columns_evaluated_once(df, **{temp_column: struct})
    fields = df.schema[temp_column].dataType.names
    return df.drop(*fields).select("*", f"{temp_column}.*").drop(temp_column)
