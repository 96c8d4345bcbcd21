import pytest

ODD_TEXTS = [
    None, "", " \t\n", "a", "A a", "one two three", "one two three", "!!! ???", "12 34",
    "déjà vu à Ñandú", "x" * 5000, "word " * 3000, "İstanbul Straße ΣΑΣ", "日本語 テキスト です",
    "tab\tand\x0bvertical\x1cseparator space", "end", "null\x00byte",
    "Don't STOP!!! it'S a_b <|endoftext|> x<|ENDOFTEXT|> J\u030cH\u0331 =\u0338 Ae\u0301,b —,x",
    "J\u030cH\u0331T\u0308, I\u0307 x=\u0338y (A.B.C.) 3,5% e-mail@host—",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts made up for the tests, with ids out of order, a null id, a null
    source and columns whose names the operators use themselves."""
    rows = [(i * 7 % 101, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", -1, "x")
            for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "one two three", "en", "s1", 1, "y")]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, copies int, segment string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
