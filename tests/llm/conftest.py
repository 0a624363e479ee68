"""Small document tables that the tests build, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Made-up words; different seeds share no run of them."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and white-space texts, a long text, repeated rows and equal texts."""
    long = prose(1, 20_000)
    return [(1, prose(2, 80), "en", "a", 1), (1, prose(2, 80), "en", "a", 1), (2, None, "en", "a", None), (3, "", None, None, 0),
            (4, " \n\t ", "de", "b", 4), (5, long, "en", "b", len(long)), (6, prose(2, 80), None, None, 5),
            (None, prose(3, 70), "en", "a", 6), (7, "one", "en", None, 3), (8, "a\0b " * 60, "en", "b", 240)]


@pytest.fixture
def documents(spark):
    def make(rows, schema=SCHEMA):
        width = len(schema.split(","))
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema).repartition(3)
    return make
