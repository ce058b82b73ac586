"""Chain origins: pointer doubling against a direct walk, including cycles."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteflow.operators.chains import chain_origins
from quoteflow.plans import jobs, reports_sql
from tests.conftest import assert_matches_sql


def walk(edges: dict):
    out = {}
    for start in edges:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = edges[cur]
            if nxt is None:
                out[start] = (cur, depth, True)
                break
            if nxt not in edges:
                out[start] = (nxt, depth + 1, False)
                break
            if nxt in seen:
                out[start] = (cur, depth, False)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def test_chain_origins_match_a_direct_walk(spark):
    edges = {
        # a long chain
        **{f"L{i:03d}": (f"L{i - 1:03d}" if i else None) for i in range(40)},
        # a chain ending at a reference that is no node
        "A1": "A0-missing", "A2": "A1", "A3": "A2",
        # a self loop, a 3-cycle and a tail leading into it
        "S": "S", "C1": "C2", "C2": "C3", "C3": "C1", "T1": "C2", "T2": "T1",
        # a lone node
        "Z": None,
    }
    df = spark.createDataFrame(list(edges.items()), "node string, next string")
    got = {r["node"]: (r["origin"], r["depth"], r["known"]) for r in chain_origins(df).collect()}
    assert got == walk(edges)


def test_a_cycle_with_a_long_tail(spark):
    n = 60
    ring = [(i, (i + 1) % n) for i in range(n)] + [(n + i, n + i - 1 if i else 17) for i in range(5)]
    got = {r["node"]: (r["origin"], r["depth"], r["known"])
           for r in chain_origins(spark.createDataFrame(ring, "node long, next long")).collect()}
    assert got == {i: ((i - 1) % n, n - 1, False) for i in range(n)} | {
        n + i: (16, n + i, False) for i in range(5)}


def test_a_large_ring(spark):
    n = 10_000
    ring = spark.range(n).select(F.col("id").alias("node"), F.pmod(F.col("id") + 1, F.lit(n)).alias("next"))
    found = chain_origins(ring)
    assert found.where(F.col("origin") == F.pmod(F.col("node") - 1, F.lit(n))).where(f"depth = {n - 1} AND NOT known").count() == n


def test_loan_chain_origin_matches_expected_sql(spark, small, odd):
    for folder in (small, odd):
        assert_matches_sql(jobs.loan_chain_origin(spark, folder),
                           reports_sql.LOAN_CHAIN_ORIGIN_SQL, folder)


def test_series_origin_matches_expected_sql(spark, small, odd):
    for folder in (small, odd):
        assert_matches_sql(jobs.application_agg_series_origin(spark, folder),
                           reports_sql.APPLICATION_AGG_SERIES_ORIGIN_SQL, folder)


def test_top_up_chain_summary_matches_expected_sql(spark, small, odd):
    for folder in (small, odd):
        assert_matches_sql(jobs.top_up_chain_summary(spark, folder),
                           reports_sql.TOP_UP_CHAIN_SUMMARY_SQL, folder)
