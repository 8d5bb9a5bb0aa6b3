"""Helpers for tests of the corpus operators."""

import re

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts; ids count from 0 unless given."""

    def make(texts, ids=None, extra=()):
        rows = [(i, t, "en", "a", None, *[None] * len(extra)) for i, t in zip(ids or range(len(texts)), texts)]
        columns = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", `{c}` string" for c in extra)
        return spark.createDataFrame(rows, columns)

    return make


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
