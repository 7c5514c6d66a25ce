"""Small documents that the tests of the text operators share."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, score double, copies int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(words))


def invented_texts() -> list[str | None]:
    """Made-up texts: plain ones, copies, near copies, repetitions, and odd ones."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(1, 400)) for _ in range(60)]
    near = [plain[i] + " " + sentence(rng, 1) for i in range(0, 60, 5)]
    line = sentence(rng, 12)
    odd = [
        None, "", "", " \t\r\n", "a", "one two", line, "\n".join([line] * 40), "Der " * 500, "x" * 70_000,
        sentence(rng, 20_000), "tab\tfeed\x0bform\x0cend\r\nno-break\xa0space", "A|B # $ % < > & *" * 9, "🙂 é é １", "\x00 \x1c",
    ]
    return plain + plain[:7] + near + odd


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One document for each text, with columns whose names the operators use themselves, nulls and a repeated row."""
    rows = [(i, t, None, (None, "", "b", "a", "é")[min(i % 9, 4)], None, 7, None, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
