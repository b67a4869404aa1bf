import pytest

#: Texts that the tests make up: copies, blanks, nulls, marks and a long text.
LONG = " ".join(f"word{i % 977} part{i % 313}" for i in range(4000))
ODD = ["", None, "   \n", "One", "one", "É é", "a b c d", "!!! ???", "emoji 😀 text", LONG, LONG + " end", "it's John's 3rd <|endoftext|> token"]


@pytest.fixture(scope="session")
def make(spark):
    """Documents from texts, with an extra column whose name could clash with a result."""

    def build(texts, ids=None):
        rows = [(ids[i] if ids else i, t, "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, score STRING").repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return ODD
