import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents made up for the tests: null, empty, blank, very short, repeated and long texts, and clashing columns."""
    long = " ".join(f"w{k % 977}x{k % 13}" for k in range(30_000))
    base = [f"word{k}" for k in range(60)]
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two three"), (6, "ONE two\tthree"),
        (7, " ".join(base)), (8, " ".join(base).upper()), (9, " ".join([*base, "tail"])), (10, " ".join([*base[:30], "cut", *base[30:]])),
        (11, long), (12, long + " end"), (13, "Größe und ÉTÉ, ünïcode 漢字 😀 text"), (14, "one two three"), (None, "nobody owns this text"), (None, None),
    ]
    return spark.createDataFrame([(i, t, "x", 1.0, "y") for i, t in rows], "doc_id long, text string, id string, score double, component_id string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
