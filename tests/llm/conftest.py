import os

import pytest

# Python workers import the package as well.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st")]


def prose(seed: int, n: int) -> str:
    """Made-up words in a fixed pseudo-random order."""
    return " ".join(WORDS[(seed * 7919 + k * k * 31 + k * seed) % len(WORDS)] for k in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near copies, shared lines, empty, null, short and very long texts."""
    base = prose(3, 120)
    words = base.split()
    near = [" ".join([*words[:k], "edited", *words[k + 1:]]) for k in (10, 50, 90)]
    far = " ".join(words[:60] + prose(9, 60).split())
    line = "This line is in many of the documents"
    return [(1, base), (2, base), (3, near[0]), (4, near[1]), (5, near[2] + " "), (6, far), (7, None), (8, ""), (9, " \n\t"),
            (10, "One two"), (11, "one  TWO"), (12, prose(5, 30_000)), (13, f"a\n{line}\nb"), (14, f"{line.upper()} \nc\n{line}"),
            (15, f"\t{line}\nd"), (16, "Ünïcode ünd 😀 emoji " * 20), (17, "x" * 100_000), (18, f"{line}\n{line}")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with further columns, some of whose names the operators use themselves."""
    rows = [(i, t, ["a", "b", None][i % 3], i, "k") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, keep string").repartition(3).cache()


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
