"""Helpers for small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts; their ids are their positions, and an extra
    column has a name that operators might use themselves."""

    def make(texts):
        rows = [(i, t, None if i % 3 == 0 else "en", "src", None, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, count string")

    return make
