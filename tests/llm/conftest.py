import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, words string"


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: near and exact copies, shared passages and lines, odd and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, line = prose(40), "A line that many documents hold, see above"
    out = [None, "", " \t\n", "one", "One", "two words", "\n\n", "é ß 漢字 😀", "a b c d e", "Straße\x0bund\x0cWeg", prose(20_000)]
    for _ in range(12):
        base = prose(rng.randint(30, 120)).split()
        out.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "new"
            out.append(" ".join(copy))
    for i in range(8):
        out.append(f"{prose(15)}\n{'  ' * (i % 2)}{line.upper() if i % 3 else line}\n{shared} {prose(10)}\n{line}" + "\nla la la la la la" * 6 * (i % 2))
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, and columns whose names the operators use themselves."""
    rows = [(i * 7 % 101 if i else 0, t, "en" if i % 2 else None, f"s{i % 3}", 1, "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="session")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
