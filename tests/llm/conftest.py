"""Synthetic text fixture for the LLM tests."""

import random

import pytest

SYLLABLES = (
    "an ber co da el fi go han in jo ka lu men no or pa ri sen ta ul ver wo".split()
)


@pytest.fixture
def prose():
    """``prose(n)`` returns a string of ``n`` random words, sampled anew on each call."""
    rng = random.Random(5)

    def generate_words(count):
        return " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
        )

    return generate_words
