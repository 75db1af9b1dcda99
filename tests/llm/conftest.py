import pytest

ODD_TEXTS = [None, "", " \t\n", "one", "one two", "Häuser & 家 🙂", "a b c " * 40_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: NULLs in every column, empty, blank and very long texts, repeats, and columns that clash with results."""
    rows = [(i, text, "src0" if i % 2 else None, "x", "y", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "one", None, None, None, None), (3, "one", "src0", "x", "y", 1), (50, "one", "src0", "x", "y", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, kept string, component_id int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
