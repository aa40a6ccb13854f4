"""Small made-up documents with odd rows."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first=0):
        rows = texts if isinstance(texts, list) else list(texts.items())
        rows = [r if isinstance(r, tuple) else (i + first, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", None, None if t is None else len(t), 0.5, 7) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def words():
    """Made-up prose: ``words(seed, n)`` gives n words."""
    import random

    def make(seed: int, n: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice(["ka", "lo", "mi", "ne", "tu", "ras"]) for _ in range(r.randint(1, 4)))
                        for _ in range(n))

    return make
