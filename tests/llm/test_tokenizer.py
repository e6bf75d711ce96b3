import os
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.prefix_table import PrefixTable
from lakeshore.llm.queries import load_piece_model
from lakeshore.llm.tokenizer import Decoder, Encoder, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

MODEL = load_piece_model()
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    add_bos=True,
    add_eos=True,
)

SEPARATOR_RUNS = st.text(" ▁\n-=", max_size=40)
FRAGMENTS = st.sampled_from(sorted(MODEL.ids)) | st.text(max_size=3) | SEPARATOR_RUNS


def merged(text, scores):
    """Tokenize text with a naive reference implementation of byte-pair encoding."""
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        i = min(pairs)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("ab?"),
)
def test_prefix_table_matches_naive_bpe_with_ties_and_unreachable_pieces(
    merge_scores, text
):
    scores = {"a": 0, "b": 0, **merge_scores}
    assert PrefixTable(scores).split(text) == merged(text, scores)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5))
def test_encoder_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(
        map(REFERENCE_TOKENIZER.encode, texts)
    )


def test_encoder_matches_sentencepiece_on_full_vocabulary_and_repeated_spaces():
    pieces = list(MODEL.ids)
    texts = [
        "".join(pieces),
        "\n".join(pieces),
        *(" " * count + "x" for count in range(70)),
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(
        map(REFERENCE_TOKENIZER.encode, texts)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999)), min_size=1, max_size=3
    )
)
def test_decoder_matches_sentencepiece_on_arbitrary_ids(id_lists):
    decoded = DECODER.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_and_long_texts_round_trip(spark, packed):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "<s> </s> <0x41> ⁇"]
    df = documents(spark, texts, "ids", "n_tokens", "decoded", "other")
    result = collect_sorted_by_id(decode(encode(df, MODEL, packed=packed), MODEL))
    assert [row["decoded"] for row in result] == [text or "" for text in texts]
    for row in result:
        ids = REFERENCE_TOKENIZER.encode(row["text"] or "")
        assert row["ids"] == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row["n_tokens"], row["other"]) == (len(ids), "extra")


def test_decode_handles_null_and_invalid_ids(spark):
    id_lists = [None, [], [None], [-1, 32_000], [229, 1, 153, 132]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id int, ids array<bigint>")
    texts = [row["decoded"] for row in collect_sorted_by_id(decode(df, MODEL))]
    assert texts == ["", "", " ⁇ ", " ⁇  ⁇ ", "�" * 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_by_id(decode(encode(documents(spark, []), MODEL), MODEL)) == []
    )
