"""Small documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ba de ki lo mu na po ri su ta".split() for b in "bel dan fir gos hum jin kat lem mor nup".split()]


@pytest.fixture
def prose():
    """prose(n, seed): n made-up words."""

    def make(n: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(WORDS, k=n))

    return make


@pytest.fixture
def documents(spark):
    """documents(texts by id): a table with extra columns whose names operators also use inside."""

    def make(texts: list[tuple[int | None, str | None]]):
        rows = [(i, text, "en", None, "x", 1) for i, text in texts]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, score int")

    return make
