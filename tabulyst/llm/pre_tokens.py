"""Split text into pre-tokens, the spans that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTER_OR_NUMBER = r"[\p{L}\p{N}]"


class PreTokenizer:
    """Pre-tokenizer that matches ``SPLIT_PATTERN`` the same way as tiktoken.

    ``regex`` may support a newer Unicode version than tiktoken, which sees the newly added letters
    and numbers as unassigned code points and therefore groups them with punctuation.
    """

    def __init__(self) -> None:
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.unassigned = _unknown_to_tiktoken()

    def split(self, text: str) -> list[str]:
        """Return the pre-tokens in order. Concatenating them reproduces the text."""
        if text.isascii() or self.unassigned.isdisjoint(text):
            return self.pattern.findall(text)
        masked = "".join(
            "?" if character in self.unassigned else character for character in text
        )
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]


def all_characters() -> str:
    """Return all Unicode code points in order, excluding surrogates."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )


@cache
def _unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters and numbers that ``regex`` recognises but tiktoken does not.

    With a single-byte vocabulary, tiktoken outputs exactly the characters its pattern matches.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=LETTER_OR_NUMBER, mergeable_ranks=byte_ranks, special_tokens={}
    )
    candidates = "".join(regex.findall(f"{LETTER_OR_NUMBER}+", all_characters()))
    return frozenset(candidates).difference(
        bytes(probe.encode_ordinary(candidates)).decode()
    )
