"""Text chunking expressions that run entirely in the JVM.

Greedily packing segments is equivalent to repeatedly matching the longest substring that fits and
ends at a separator, so each separator needs only one regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators in priority order: paragraphs, lines, words.
SEPARATORS = ("\n\n", "\n", " ")


def split_text(text: Column, chunk_size: int) -> Column:
    """Split text into an array of chunks of 1 to ``chunk_size`` code points each.

    An oversized segment is split on the next separator, without being merged with its neighbours,
    and at a fixed width as a last resort. Separators between chunks are dropped; nothing else is
    trimmed.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk size must be at least 1, got {chunk_size}")
    patterns = [_chunk_pattern(separator, chunk_size) for separator in SEPARATORS]
    chunks = F.when(text != "", F.array(text)).otherwise(F.array())
    for pattern in [*patterns, f"(?s)(.{{1,{chunk_size}}})"]:
        chunks = _split_oversized(chunks, pattern, chunk_size)
    return chunks


def chunk_overlaps(chunks: Column, overlap: int) -> Column:
    """Return the last ``overlap`` code points of each chunk's predecessor; empty for the first."""
    if overlap < 0:
        raise ValueError(f"overlap must not be negative, got {overlap}")
    previous_chunks = F.slice(F.array_prepend(chunks, ""), 1, F.size(chunks))
    return F.transform(previous_chunks, lambda chunk: F.right(chunk, F.lit(overlap)))


def _chunk_pattern(separator: str, chunk_size: int) -> str:
    """Build a regex that skips leading separators and captures the longest chunk that fits.

    If none fits, it captures one whole oversized segment.
    """
    boundary = f"(?={separator})"
    if len(separator) > 1:
        # Consecutive newlines are grouped into separators from left to right.
        boundary += f"(?<=[^{separator[0]}](?:{separator}){{0,{chunk_size}}})"
    return rf"(?s)\G(?:{separator})*+(.{{1,{chunk_size}}}(?:\z|{boundary})|.+?(?={separator}|\z))"


def _split_oversized(chunks: Column, pattern: str, chunk_size: int) -> Column:
    def split_chunk(chunk: Column) -> Column:
        subchunks = F.regexp_extract_all(chunk, F.lit(pattern))
        return F.when(F.length(chunk) > chunk_size, subchunks).otherwise(F.array(chunk))

    return F.flatten(F.transform(chunks, split_chunk))
