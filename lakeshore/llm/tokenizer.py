"""Encode and decode text columns with a SentencePiece byte-pair encoding (BPE) model.

Token ids match the ``sentencepiece`` library, which is used only to read the model file. Texts are
split into segments at character boundaries that no piece can span. Each task encodes each distinct
segment once, with :class:`PrefixTable`, and assembles the documents' token ids with Arrow.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from lakeshore.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from lakeshore.llm.prefix_table import MemoCache, PrefixTable
from lakeshore.llm.texts import (
    TextBuffer,
    map_slices,
    to_struct_array,
    with_struct_fields,
)

# SentencePiece's whitespace marker and its decoded text for the unknown token.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

_SEGMENT_CACHE_SIZE = 250_000


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``ids`` and ``scores`` hold the normal pieces, with literal spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    size: int
    begin_id: int
    end_id: int
    unknown_id: int


def load_model(path: str | os.PathLike) -> PieceModel:
    """Load a model file on the driver. Executors do not need a copy.

    The model must be BPE with byte fallback, BOS and EOS ids, a dummy prefix and no other
    normalisation. It is rejected if a test string encodes differently than with ``sentencepiece``.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = {
        processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
        for token_id in range(processor.vocab_size())
        if not any(is_special(token_id) for is_special in special_checks)
    }
    model = PieceModel(
        ids=ids,
        scores={
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        },
        byte_ids=[processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
        size=processor.vocab_size(),
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
        unknown_id=processor.unk_id(),
    )
    test_text = "  Unnormalised\tﬁgures:   １２ é \U000e0001 tokenisations\n"
    expected = [model.begin_id, *processor.encode(test_text), model.end_id]
    if (
        min(expected) < 0
        or Encoder(model).encode(pa.array([test_text]))[0].as_py() != expected
    ):
        raise ValueError(f"{path} is not an unnormalised BPE model with byte fallback")
    return model


def encode(
    documents: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenise each text without truncation, adding ``ids`` (with BOS and EOS) and ``n_tokens``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. A null
    or empty text yields only BOS and EOS. Rows are encoded independently, so duplicates are kept
    and get identical ids. Existing ``ids`` and ``n_tokens`` columns are replaced.
    """

    def make_mapper():
        encoder = Encoder(model)

        def encode_slice(texts: pa.Array) -> pa.StructArray:
            ids = encoder.encode(texts)
            lengths = ids.value_lengths().cast(pa.int64())
            return to_struct_array(
                ids=_pack_ids(ids) if packed else ids, n_tokens=lengths
            )

        return encode_slice

    return_type = (
        f"struct<ids: {'binary' if packed else 'array<int>'}, n_tokens: bigint>"
    )
    return with_struct_fields(
        documents, map_slices(text_column, make_mapper, return_type)
    )


def decode(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Decode array or packed ids from :func:`encode`, adding or replacing the ``decoded`` column.

    Control tokens and the dummy prefix are removed, and each invalid UTF-8 byte becomes U+FFFD.
    Null or out-of-range ids are treated as the unknown token, and null lists as empty.
    """

    def make_mapper():
        decoder = Decoder(model)
        return lambda ids: to_struct_array(decoded=decoder.decode(_unpack_ids(ids)))

    return with_struct_fields(
        df, map_slices(ids_column, make_mapper, "struct<decoded: string>")
    )


class Encoder:
    """Encodes Arrow text columns, using a bounded cache of encoded segments."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = PrefixTable(model.scores)
        self._segment_ids = MemoCache(self._encode_segment)
        # Marks the byte pairs that can occur inside one token, within a character or a piece.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self._joinable[vocab_bytes[:-1], vocab_bytes[1:]] = True

    def encode(self, column: pa.Array) -> pa.ListArray:
        if len(self._segment_ids) > _SEGMENT_CACHE_SIZE:
            self._segment_ids.clear()
        self._table.forget()

        # The space that TextBuffer puts before each text serves as the dummy prefix.
        texts = TextBuffer.of(pc.replace_substring(column, _SPACE_MARK, " "))
        text_bytes = texts.octets[: texts.bounds[-1] + 1].astype(np.uint16)
        is_boundary = np.append(
            True, ~self._joinable.take(text_bytes[:-1] << 8 | text_bytes[1:])
        )
        is_boundary[texts.bounds] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = _to_binary_array(segment_offsets, texts.data).dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded_segments = pa.array(
            [self._segment_ids[segment] for segment in unique_segments], pa.binary()
        )
        tokens = _unpack_ids(encoded_segments.take(segments.indices))

        token_offsets = tokens.offsets.to_numpy()[
            np.searchsorted(segment_offsets, texts.bounds)
        ]
        lengths = np.diff(token_offsets) * (np.diff(texts.bounds) > 1)
        output_offsets = lengths_to_offsets(lengths + 2)
        ids = np.full(output_offsets[-1], self._model.end_id, np.int32)
        ids[output_offsets[:-1]] = self._model.begin_id
        content_ids = tokens.values.to_numpy()[
            concat_ranges(token_offsets[:-1], lengths)
        ]
        ids[concat_ranges(output_offsets[:-1] + 1, lengths)] = content_ids
        return to_list_array(output_offsets, ids)

    def _encode_segment(self, segment: bytes) -> bytes:
        vocab, ids = self._model.ids, array("i")
        for piece in self._table.split(segment.decode()):
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


class Decoder:
    """Decodes Arrow columns of token id lists."""

    def __init__(self, model: PieceModel):
        token_bytes = [b""] * model.size
        token_bytes[model.unknown_id] = _UNKNOWN_TEXT.encode()
        for byte, token_id in enumerate(model.byte_ids):
            token_bytes[token_id] = bytes([byte])
        unprefixed_bytes = token_bytes.copy()
        for piece, token_id in model.ids.items():
            token_bytes[token_id], unprefixed_bytes[token_id] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        self._model = model
        self._spellings = pa.array(token_bytes + unprefixed_bytes, pa.binary())
        self._is_control = np.array([not token for token in token_bytes] * 2)
        self._continues = np.isin(np.arange(2 * model.size), model.byte_ids[0x80:0xC0])

    def decode(self, column: pa.ListArray) -> pa.Array:
        vocab_size = self._model.size
        unknown_id = self._model.unknown_id
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        ids = column.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)

        # Map each text's first non-control token to its variant without the dummy prefix.
        content_positions = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_positions = content_positions[
            np.searchsorted(content_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size

        if not np.any(self._is_control[ids[:-1]] & self._continues[ids[1:]]):
            try:
                return pc.binary_join(
                    to_list_array(offsets, self._spellings.take(ids)), b""
                ).cast("string")
            except pa.ArrowInvalid:
                pass
        return pa.array(
            map(self._decode_broken, np.split(ids, offsets[1:-1])), pa.string()
        )

    def _decode_broken(self, ids: np.ndarray) -> str:
        segments = np.split(ids, np.flatnonzero(self._is_control[ids]))
        parts = (b"".join(self._spellings.take(part).to_pylist()) for part in segments)
        text = "".join(part.decode(errors="surrogateescape") for part in parts)
        return re.sub(r"[\udc80-\udcff]", "�", text)


def _to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return _to_binary_array(
        4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4")
    )


def _unpack_ids(ids: pa.Array) -> pa.ListArray:
    if pa.types.is_nested(ids.type):
        return ids
    ids = ids.cast(pa.binary()).fill_null(b"")
    data = pc.binary_join(to_list_array(np.array([0, len(ids)]), ids), b"")[
        0
    ].as_buffer()
    return to_list_array(
        lengths_to_offsets(pc.binary_length(ids).to_numpy()) // 4,
        np.frombuffer(data, "<i4"),
    )
