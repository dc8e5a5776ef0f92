import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, label int"
SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve wo xa yo zu".split()


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, words)`` gives the same text for the same arguments."""
    def make(seed: int, words: int = 120) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
    return make


@pytest.fixture(scope="session")
def table(spark):
    """A documents table of (doc_id, text) rows, with more columns whose names operators may use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space, a null id, a repeated row and a very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (None, "lost words"), (4, "same row"), (4, "same row"), (5, "long " * 300_000), (6, "é"), (7, "..!")]
