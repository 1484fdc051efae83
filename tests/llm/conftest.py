"""Rows that tests of the corpus operators build themselves."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function that makes up distinct sentences of n words, the same for the same seed."""

    def make(n: int, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))

    return make
