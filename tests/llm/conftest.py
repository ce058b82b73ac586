"""Small document tables for the corpus tests, and plain versions of what the operators compute."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """The 200 documents of the smallest tables and what their ids say."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs; odd columns come with it."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, None, f"src{(i or 0) % 3}" if (i or 0) % 4 else None, None, "x", 1.5, "y") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, row string, size double, "
            "`kept` string")
    return build


#: Made up for the tests: odd texts that every operator must take.
ODD_TEXTS = [None, "", " ", "\n\n\t", "one", "one two three four", "Ünï  cödé x\x1cy", "a" * 100_000,
             "word " * 30_000, "same text here for all of us", "same text here for all of us", "é" * 50 + "\x00 z"]
