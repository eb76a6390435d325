import pytest

# Made-up texts for the tests, with odd rows: null, empty, short, repeated and long ones.
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards watch from a green hill "


@pytest.fixture(scope="session")
def odd_documents(spark):
    numbered = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, None, None, 5), (2, "", "b", 5), (3, "one two", "b", 5), (4, "one two", "b", 5),
            (5, SENTENCE * 8, "b", 5), (6, SENTENCE * 8, "a", 5), (7, "x " + SENTENCE * 8 + "end", "a", 5),
            (8, numbered, "a", 5), (9, numbered.replace("w1500 ", "changed "), None, 5),
            (None, "no id here", "a", 5), (10, " \t\n ", "a", 5), (11, "Grüße,  an\n \n alle é", "c", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id < 0")
