"""Documents made up for the tests, with the odd cases that every operator must survive."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, words int, __slot int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Turns a list of texts, or of (doc_id, text[, source]), into documents with extra columns."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None, "x", 1, None) for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    prose = " ".join(f"word{i * i % 97}" for i in range(60))
    return [None, "", " \n\t ", "\n\n", "one", prose, prose, prose.upper(), prose + " more", "é ß 漢字 " * 9,
            " ".join(f"w{i}" for i in range(60_000)), "nul\x00 and \u00a0 spaces\u2003here", "x" * 50_000, None]
