import pytest

from made_up_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string, band int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table with further columns whose names clash with those operators use."""
    def make(texts, first_id=0, ids=None, langs=None, sources=None):
        n = len(texts)
        ids, langs, sources = ids or range(first_id, first_id + n), langs or ["en"] * n, sources or ["web"] * n
        return spark.createDataFrame(
            [(i, t, lang, s, None if t is None else len(t), "x", "y", 7)
             for i, t, lang, s in zip(ids, texts, langs, sources)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, very long and repeated texts, a repeated row and a null id."""
    texts = [None, "", " \n\t ", "123 456", "x" * 150_000, prose(1, 30_000), prose(2, 50), prose(2, 50),
             prose(2, 50), prose(3, 50)]
    return make_docs(texts, ids=[0, 1, 2, 3, 4, 5, 6, 6, 8, None], langs=[None, "en"] * 5,
                     sources=[None, "web", "book", "web", "web"] * 2)
