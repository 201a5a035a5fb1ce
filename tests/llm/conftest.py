import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: random words, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    known = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(known, k=60))
    found = [" ".join(rng.choices(known, k=rng.randint(1, 150))) for _ in range(80)]
    for k in range(40):
        words = found[k].split()
        for _ in range(1 + len(words) // 60):
            words[rng.randrange(len(words))] = rng.choice(known)
        found.append(" ".join(words))
    found += found[:10] + [f"{t}\n{passage}  {t[:20]}" for t in found[10:30]]
    found += [None, "", " \n ", "a", "a a a a " * 40, "B" * 300, "Ab aB", "ab AB"]
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts by id, with other columns whose names an operator might use itself."""
    rows = [(k, t, "x", k, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, doc long, starts string").repartition(3).cache()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Repeated rows, repeated ids with other texts, and null ids."""
    long = " ".join(f"w{k}" for k in range(70))
    return spark.createDataFrame([(1, long), (1, long), (1, long + " end"), (None, long), (None, None), (2, "")],
                                 "doc_id long, text string")
