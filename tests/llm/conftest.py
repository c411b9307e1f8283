import pytest

from ledgerline.llm.queries import vocabulary_file

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = [f"word{i}" for i in range(400)]


def passage(start: int, n: int) -> str:
    return " ".join(WORDS[(start * 7 + i * (start + 3)) % 400] for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and wordless texts, repeated rows, a very long word and a clashing column."""
    long = passage(1, 60)
    rows = [
        (1, long, "en", "a", "x"),
        (2, long, "en", "a", "x"),
        (2, long, "en", "a", "x"),
        (3, long + " tail", None, None, None),
        (4, None, "en", "b", "x"),
        (5, "", "en", "b", "x"),
        (6, " \n\t ", None, "b", "x"),
        (None, "one two", "en", None, "x"),
        (8, "two one", "en", "c", "x"),
        (9, "é" * 3000 + " <|endoftext|> it's 12.5!", "fr", "c", "x"),
        (10, passage(5, 9000), "en", "a", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def pieces_file():
    return vocabulary_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def tokenizer_file():
    return vocabulary_file("word_bpe_49k.json")
