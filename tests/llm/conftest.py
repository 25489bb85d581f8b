import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up texts: prose, copies that differ in case, near copies, notices, invented personal data, odd characters.
LONG = " ".join(f"word{i % 97} other{i % 61}" for i in range(4000))
BASE = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    None, "", "   \n\t ", "one", "One", "two words", BASE, BASE.upper(), BASE + " tail", "head " + BASE, BASE.replace("w5 ", "x "),
    BASE.replace("w10 ", "").replace("w40 ", ""), " ".join(f"w{i}" for i in range(30)), LONG, LONG, LONG + " end", "é É ẞ ñ 中文 🙂 a\x00b",
    "cc by CC-BY cc by. All rights  reserved\nGeneral Public License", "mail a.b@c.example, 10.0.0.256 and 10.0.0.25 or +1 (555) 010-9999",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "it's <|endoftext|> we'll", "x" * 5000, "a" * 300 + " " * 300 + "!",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows: nulls in every column but the id, ties, repeated rows and clashing names of extra columns."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "a", "a", "b", None)[i % 5], None if t is None else len(t)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:7], SCHEMA).selectExpr("*", "doc_id as id", "lang as digest", "source as lane", "n_chars as size")


@pytest.fixture(scope="session")
def distinct_docs(docs):
    return docs.distinct()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
