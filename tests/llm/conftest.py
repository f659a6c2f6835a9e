import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Made up for the tests: odd texts that every operator must take.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n a \n",
    "one",
    "One two  three\tfour\nfive six",
    "One two three four five six",
    "café naïve   x   y 　  z \n\n end",
    "don't we'll I'd <|endoftext|> <|startoftext|>x <|ENDOFTEXT|>",
    "שלום 你好 \U0001f600\U0001f600 İİ Å ΣΣ",
    "12,345.67 %%% ### a_b \\### Assistant: </turn> ok \\b",
    "tab\t\ttab \x0b\x0c\r\n \r end \x1c\x1d\x85 q",
    "word " * 30000,
    "a" * 3000,
    "same line\nother line\nsame line",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with a column whose name clashes with results."""
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, DOC_SCHEMA).selectExpr("*", "'x' as kept", "'y' as n_tokens", "'z' as id", "1 as `key`")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """A small table of documents with nulls."""
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")
