"""Tests for the byte and array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.arrays import delta_encode, pack, unpack
from lakeshore.llm.texts import WHITESPACE, TextBuffer, iter_slices
from tests.llm.corpus import words_of

INTEGERS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))
TEXTS = st.lists(st.none() | st.text("aAb\x00é😀 \n", max_size=60), max_size=8)


@settings(deadline=None, database=None)
@given(st.lists(INTEGERS, max_size=4))
def test_delta_encoding_and_packing_round_trip(arrays):
    packed = pack(*(delta_encode(np.array(array, np.int64)) for array in arrays))
    assert [array.cumsum().tolist() for array in unpack(packed)] == arrays


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = TextBuffer.of(pa.array(texts, pa.string())).lowered().words(WHITESPACE)
    expected = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_position():
    long_words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "z" * 9_999 + "y",
    ]
    column = pa.array([*long_words, "z" * 10_000, "a", "a\x00"])
    assert len(set(TextBuffer.of(column).words(WHITESPACE).hashes())) == len(column)


def test_slices_cover_every_row_once():
    column = pa.array(["x" * 25, None, "", "y" * 3, "z" * 9, "w"])
    batches = [column[row_slice].to_pylist() for row_slice in iter_slices(column, 10)]
    assert len(batches) > 1 and sum(batches, []) == column.to_pylist()
