"""Tokenization of text columns into packed token ids.

Each text's ids are packed into one binary value as little-endian unsigned 32-bit integers. Training
data loaders memory-map this layout, and Spark can move it without unpacking it.
"""

from __future__ import annotations

import json
import os
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.llm.pre_tokens import SPLIT_PATTERN
from tabulyst.llm.texts import SliceFunction, map_slices, text_or_empty, to_buffer

ID_TYPE = np.dtype("<u4")
PLACEHOLDER_SPECIAL_TOKENS = {"<|unused|>": 1 << 31}


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory) / name


def tokenize(text: ColumnOrName, tokenizer_file: str | Path) -> Column:
    """Encode each text as packed token ids with a ``tokenizers`` model, treating null as empty.

    No special tokens are added, and any in the input are encoded as ordinary text. Plain byte-level
    BPE models run on tiktoken, which produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = _merge_ranks(json.loads(tokenizer_json))

    def create_encode_fn() -> SliceFunction:
        encoder = _TextEncoder(tokenizer_json, ranks)
        return lambda texts: pa.array(
            map(encoder.encode, texts.to_pylist()), pa.binary()
        )

    return map_slices(make_valid_utf8(text_or_empty(text)), create_encode_fn, "binary")


def unpack_ids(ids: ColumnOrName) -> Column:
    """Unpack token ids into an integer array. Null yields an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        content, offsets = to_buffer(values)
        list_offsets = pa.array(offsets // ID_TYPE.itemsize, pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, content.view(ID_TYPE).astype(np.int32)
        )

    return map_slices(col(ids), lambda: unpack, "array<int>")


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE model that merges in id order, else None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [config.get(name) for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
        model.get("end_of_word_suffix"),
    ]
    unsupported += [not token["special"] for token in config["added_tokens"]]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not any(unsupported)
    )
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""))
        for pair in model.get("merges", [])
    ]
    if (
        not is_supported
        or not merge_ids
        or None in merge_ids
        or merge_ids != sorted(set(merge_ids))
    ):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points starting at 256.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_bytes = dict(enumerate(unprintable, 256))
    special_ids = {t["id"] for t in config["added_tokens"]}
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank not in special_ids
    )
    return {token.translate(to_bytes).encode("latin-1"): rank for token, rank in tokens}


class _TextEncoder:
    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self.definition = tokenizer_json
        self.general = None
        # Pass a placeholder: with no special tokens, tiktoken checks for one at every character.
        self.by_ranks = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=PLACEHOLDER_SPECIAL_TOKENS,
        )

    def encode(self, text: str) -> bytes:
        if self.by_ranks:
            # tiktoken's regex fails on runs of about a million identical characters; fall back.
            with suppress(ValueError):
                return self.by_ranks.encode_to_numpy(
                    text, disallowed_special=()
                ).tobytes()
        if self.general is None:
            self.general = Tokenizer.from_str(self.definition)
            self.general.encode_special_tokens = True
            self.general.no_truncation()
        return np.array(
            self.general.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()
