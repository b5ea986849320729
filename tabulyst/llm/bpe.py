"""Byte-level BPE, backed by a SentencePiece model built from a token rank file.

Rank-based BPE merges the adjacent pair with the lowest rank, leftmost first. SentencePiece does
the same by highest score, but operates on characters. Each byte is therefore mapped to a unique
character, each token becomes a piece scored by its negated rank, and normalisation is disabled.
"""

from __future__ import annotations

import base64
import struct
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.llm.pre_tokens import PreTokenizer
from tabulyst.llm.texts import (
    SliceFunction,
    concatenate,
    from_buffer,
    map_slices,
    text_or_empty,
    to_buffer,
)
from tabulyst.llm.tokens import ID_TYPE
from tabulyst.llm.word_cache import WordCache

ENCODING_SLICE_BYTES = 2 << 20
# Pre-tokens are encoded in batches. Each ends in an out-of-vocabulary separator that never merges.
PRE_TOKENS_PER_CALL = 64
SEPARATOR = "|"

# U+0100 to U+01FF are all letters, so none has a special meaning in SentencePiece.
BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Field numbers and enum values from SentencePiece's model protobuf schema.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
UNKNOWN_PIECE = 2
TRAINER_MODEL_TYPE, BPE_MODEL = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5


@dataclass(frozen=True)
class BytePairCodec:
    """Encode and decode columns with a serialised ``model`` whose piece ids are the token ranks.

    Both operations are column expressions that need no shuffle and read no other columns. Each
    row is processed independently and in full, regardless of its length or any duplicates.
    """

    model: bytes

    @classmethod
    def from_rank_file(cls, path: str | Path) -> BytePairCodec:
        """Load a file with one Base64 token and rank per line. Ranks must be contiguous from 0."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError("ranks must run from 0 without gaps")
        return cls.from_tokens([tokens[rank] for rank in range(len(tokens))])

    @classmethod
    def from_tokens(cls, tokens: list[bytes]) -> BytePairCodec:
        """Build a codec from distinct tokens in rank order. All 256 single bytes are required."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        pieces = [
            _encode_protobuf_field(PIECE_TEXT, _token_to_piece(token).encode())
            + _encode_protobuf_field(PIECE_SCORE, -float(rank))
            for rank, token in enumerate(tokens)
        ]
        pieces.append(
            _encode_protobuf_field(PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(PIECE_TYPE, UNKNOWN_PIECE)
        )
        normalizer = _encode_protobuf_field(NORMALIZER_NAME, b"identity") + b"".join(
            _encode_protobuf_field(option, 0)
            for option in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES)
        )
        return cls(
            b"".join(_encode_protobuf_field(MODEL_PIECES, piece) for piece in pieces)
            + _encode_protobuf_field(
                MODEL_TRAINER, _encode_protobuf_field(TRAINER_MODEL_TYPE, BPE_MODEL)
            )
            + _encode_protobuf_field(MODEL_NORMALIZER, normalizer)
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as packed ids, without special tokens. Null or empty text yields no ids."""
        encoder_factory = partial(self._encoder, PreTokenizer())
        return map_slices(
            text_or_empty(text), encoder_factory, "binary", ENCODING_SLICE_BYTES
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed ids to bytes. Null input and out-of-vocabulary ids yield no bytes."""
        return map_slices(col(ids), self._decoder, "binary")

    def _load(self) -> tuple[SentencePieceProcessor, list[bytes]]:
        """Deserialise the model and return it with the bytes of each piece."""
        model = SentencePieceProcessor(model_proto=self.model)
        pieces = model.id_to_piece(list(range(model.unk_id())))
        return model, [
            piece.translate(CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces
        ]

    def _encoder(self, pre_tokenizer: PreTokenizer) -> SliceFunction:
        model, tokens = self._load()
        vocabulary = pa.array(tokens, pa.binary())
        split = pre_tokenizer.split
        ranks = np.arange(len(tokens) + 1, dtype=ID_TYPE)
        packed_ranks = from_buffer(ranks, ranks * ID_TYPE.itemsize)

        def encode_words(words: pa.Array) -> pa.Array:
            parts, offsets = [], [0]
            for word in words.to_numpy(zero_copy_only=False):
                parts += split(word.decode(errors="replace"))
                offsets.append(len(parts))
            pre_tokens = pa.array(parts, pa.string()).cast(pa.binary())
            # An exact vocabulary match takes precedence, even if no merge sequence produces it.
            matched_ids = packed_ranks.take(pc.index_in(pre_tokens, vocabulary))
            return concatenate(
                pc.coalesce(matched_ids, _encode_pre_tokens(model, pre_tokens)),
                np.array(offsets),
            )

        return WordCache(encode_words).encode

    def _decoder(self) -> SliceFunction:
        _, tokens = self._load()
        vocabulary = pa.array([*tokens, b""], pa.binary())

        def decode(packed_ids: pa.Array) -> pa.Array:
            buffer, offsets = to_buffer(packed_ids)
            ids = np.minimum(buffer.view(ID_TYPE), len(tokens))
            return concatenate(vocabulary.take(ids), offsets // ID_TYPE.itemsize)

        return decode


def _encode_pre_tokens(model: SentencePieceProcessor, pre_tokens: pa.Array) -> pa.Array:
    """Encode each pre-token as packed token ids."""
    buffer, offsets = to_buffer(pre_tokens)
    code_points = np.insert(
        buffer.astype("<u2") + BYTE_TO_CHARACTER[0], offsets[1:], ord(SEPARATOR)
    )
    text = code_points.tobytes().decode("utf-16-le")
    starts = (offsets + np.arange(len(offsets)))[:-1:PRE_TOKENS_PER_CALL].tolist()
    id_batches = (
        model.encode(text[start:end]) for start, end in pairwise([*starts, len(text)])
    )
    ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
    separator_indices = np.flatnonzero(ids == model.unk_id())
    id_offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    return from_buffer(np.delete(ids, separator_indices), id_offsets * ID_TYPE.itemsize)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
