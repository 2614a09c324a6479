"""Small tables of made-up text with the odd rows every text operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "su") for b in ("ran", "tel", "vor", "dis") for c in ("", "o", "ith")]


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, a shared passage, and empty, null, odd and very long texts."""
    shared = sentence(1, 90)
    out = {k: sentence(100 + k, 120) for k in range(12)}
    out |= {20: out[3], 21: out[3], 22: out[4] + " Ending.", 23: shared + " " + sentence(7, 60),
            24: sentence(8, 60) + "\n" + shared, 30: None, 31: "", 32: " \n\t ", 33: "word", 34: "é" * 700,
            35: "12 34 !?", 36: "a\x1cb <|endoftext|> c", 37: sentence(9, 9000), 38: "x " * 900}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names clash with those that operators use inside."""
    rows = [(k, t, "en" if k % 2 else None, "s", None, 1, 2) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "id int, component int")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
