from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from quoteflow.llm import exact_dedup
from tests.llm.conftest import ODD_TEXTS


def plain(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), k == 0, sha) for k, i in enumerate(ids)]
    return sorted(out, key=str)


def check(df):
    found = [tuple(r) for r in exact_dedup.exact_duplicates(df).collect()]
    assert sorted(found, key=str) == plain([(r["doc_id"], r["text"]) for r in df.collect()])


def test_odd_texts_and_repeated_rows(docs):
    check(docs([*enumerate(ODD_TEXTS), (3, "\n\n\t"), (None, "one"), (None, "null id"), (9, "a \t b"), (8, "a b")]))


def test_empty_table(docs):
    assert exact_dedup.exact_duplicates(docs([])).count() == 0


def test_one_group_over_many_partitions(spark, docs):
    """A group of copies that fills several ranges is joined up again."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(docs([("copy" if i % 3 else f"own {i}") for i in range(2000)]))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_corpus(corpus):
    check(corpus)


def test_rows_that_stay_keep_their_columns(docs):
    df = docs(["a  b", "a b", "c"])
    left = exact_dedup.without_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r["text"] for r in left.collect()) == ["a  b", "c"]
