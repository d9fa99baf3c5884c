import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents made up for the tests, odd ones included: nulls, empty and long
    texts, copies, near copies, ties and a column named like a result."""
    long = " ".join(f"w{i % 997}x{i}" for i in range(20_000))
    base = " ".join(f"alpha{i}" for i in range(120))
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [
        (1, base, "en", "a"),
        (2, base, "en", None),
        (3, base.replace("alpha60", "changed"), "en", "a"),
        (4, None, None, "a"),
        (5, "", "en", "b"),
        (6, "two words", "en", "b"),
        (7, "Two  WORDS", None, "b"),
        (8, long, "en", "b"),
        (9, f"start of one {passage} and its end", "en", "a"),
        (10, f"another {passage}\nwith more text after", "en", "b"),
        (11, "12 + 34 = 46 !", None, "c"),
        (12, "Ünïcode Œuvre <|endoftext|> it's 'll don't  😀 é", "fr", "c"),
    ]
    return spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, lang string, source string, score int")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.filter("doc_id < 0")
