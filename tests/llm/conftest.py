import random

import pytest


@pytest.fixture(scope="session")
def words():
    """Made-up words, so that texts built by the tests share no phrase by chance."""
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(4000)]


@pytest.fixture(scope="session")
def texts(words):
    """Invented documents: plain ones, copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(6)
    rows = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 150))) for _ in range(60)]
    rows += rows[:5]
    rows += [t.replace(" ", "  ", 3) + " end" for t in rows[5:12]]
    rows += [f"{rng.choice(words)} {rows[20]} \n{rng.choice(words)}" for _ in range(6)]
    rows += ["", None, " \t\n", "a", "same word " * 40, "ÉCOLE été " * 30, "x" * 5000]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 10 else None, "en") for i, t in texts],
                                 "doc_id long, text string, source string, _found string")
