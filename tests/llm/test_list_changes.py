"""Changes between two versions of URL lists."""

from __future__ import annotations

import pytest

from quoteflow.llm import list_changes, queries
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_comparing_every_page_with_every_entry(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(queries.compare_url_lists(spark, path), list_changes.URL_LIST_CHANGES_SQL, path)


def test_hosts_paths_and_exceptions(spark):
    urls = ["https://me:pw@Shop.Example.org:8080/en/a?x=/de/", "http://example.org", "http://notexample.org/en/",
            "https://example.org/EN/", "no host", None, "https://a.example.net/x#y", "https://a.example.net/x#y"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    lists = spark.createDataFrame(
        [(1, "block", " example.NET "), (1, "block", "example.net"), (2, "block", "example.org/en/"),
         (2, "block", "example.org"), (2, "allow", "example.org/EN"), (2, "block", None)],
        "version int, list_name string, entry string")
    found = {tuple(r) for r in list_changes.list_changes(pages, lists).collect()}
    assert found == {("example.org", 2, 0), ("example.net", 0, 2)}
    assert list_changes.list_changes(pages.limit(0), lists).isEmpty()
    assert list_changes.list_changes(pages, lists.limit(0)).isEmpty()
