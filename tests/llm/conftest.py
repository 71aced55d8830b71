"""Small documents that the tests build themselves."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (doc_id, text) pairs."""

    def make(rows):
        full = [(i, t, None, None, None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose: ``prose(seed, words)``."""
    syllables = "ba de ki lo mu ra se ti vo zu an el ir on".split()

    def write(seed, words=120):
        r = random.Random(seed)
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(words))

    return write


# Made up for the tests: texts that are null, empty, blank, odd or very long.
ODD_TEXTS = [None, "", " \n\t ", "a", "é", "\x1c \x0b x", "日本語" * 40, "ab " * 30_000, "a" * 40_000, "ﬁ ½ é \U0001f600" * 9]


@pytest.fixture(scope="session")
def odd_rows():
    return list(enumerate([*ODD_TEXTS, *ODD_TEXTS[3:6]]))
