import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeated rows and keys, clashing column names."""
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(6000))
    story = "The quick brown fox jumps over the lazy dog while seven wizards box with jars of liquor near the quay"
    rows = [(1, story, "a", 7), (2, story, "a", 7), (2, story, "a", 7), (3, story + ".", None, 1), (4, None, None, None),
            (5, "", "b", 2), (6, "   \n\t ", "b", 2), (None, "a null key with some words in it for good measure", "b", 3),
            (7, long_text, "a", 4), (8, "Ünïcödé ½ ²³ 日本語 😀 <|endoftext|> don't  stop\n\nhere", "c", 5),
            (9, "one two three four five " * 9, "c", 5), (9, "same key, another text; it has ten words or more, surely", "c", 6),
            (10, "line one is here\nline two\nline one is here\n\nline one is here", "a", 6)]
    rows += [(100 + i, f"short text number {i % 4} of the hot source with a few more words", "hot", i) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(5).cache()
