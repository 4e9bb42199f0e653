import pytest

# Texts made up for the tests: words, copies, near copies, blanks, nulls and odd white space.
LINE = "one two three four five six seven eight nine ten"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, blank and long texts, copies and clashing column names."""
    rows = [
        (1, f"{LINE}\nshort line\n{LINE}", "en", "a", "x"),
        (2, f"{LINE} eleven\nother words here", "en", "a", None),
        (3, None, None, None, "x"),
        (4, "", "de", None, "x"),
        (5, " \t\n \r\n", "de", "b", "x"),
        (6, "the " * 3000 + "end", "en", "b", "x"),
        (7, " ".join(f"w{i}" for i in range(5000)), "en", "c", "x"),
        (8, " ".join(f"w{i}" for i in range(5000)), "en", "c", "x"),
        (None, f"{LINE}\nno id", "en", "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id = 99")
