"""Approximate summaries within their error bounds, and the check model's accuracy."""

from __future__ import annotations

import math

from quoteflow.plans import jobs
from quoteflow.plans.models_sql import CURRENT_QUOTES_SQL, STG_LOANS_SQL
from tests.conftest import data_dir, duck_rows


def _exact(sql: str, folder: str) -> dict:
    cols, rows = duck_rows(sql, folder)
    return {r[:-1]: r[-1] for r in rows}


def test_customers_per_brand_within_bound(spark, small, odd):
    for folder in (small, odd):
        exact = _exact("WITH s AS (" + STG_LOANS_SQL + ") SELECT brand, "
                       "count(DISTINCT customer_ref) FROM s GROUP BY 1", folder)
        got = {(r["brand"] if r["brand"] is not None else "<NULL>",): r["customers_estimate"]
               for r in jobs.approx_customers_per_brand(spark, folder).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            n = int(n)
            if n < 100:
                assert got[k] == n
            else:
                assert abs(got[k] - n) <= 0.05 * n


def test_loan_value_quantiles_within_bound(spark, small):
    base = "WITH v AS (" + CURRENT_QUOTES_SQL + "), x AS (SELECT brand, loan_term, loan_value, " \
        "row_number() OVER (PARTITION BY brand, loan_term ORDER BY loan_value) AS k, " \
        "count(*) OVER (PARTITION BY brand, loan_term) AS n FROM v WHERE loan_value IS NOT NULL) "
    got = {(str(r["brand"]) if r["brand"] is not None else "<NULL>",
            str(r["loan_term"]) if r["loan_term"] is not None else "<NULL>"): r
           for r in jobs.approx_loan_value_quantiles(spark, small).collect()}
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        exact = _exact(base + f"SELECT brand, loan_term, min(loan_value) FROM x "
                              f"WHERE k >= ceil({q} * n) GROUP BY 1, 2", small)
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k][name] - float(v)) <= 0.05 * abs(float(v))


def test_heavy_customers_meet_the_thresholds(spark, small):
    counts = _exact("SELECT customer_ref, count(*) FROM quote_feed WHERE quote_ref IS NOT NULL "
                    "AND customer_ref IS NOT NULL GROUP BY 1", small)
    total = int(_exact("SELECT 'all', count(*) FROM quote_feed WHERE quote_ref IS NOT NULL",
                       small)[("all",)])
    got = {r["customer_ref"]: r["rows_estimate"]
           for r in jobs.approx_heavy_customers(spark, small).collect()}
    for (cust,), n in counts.items():
        if int(n) >= 0.01 * total:
            assert cust in got
    for cust, est in got.items():
        assert int(counts[(cust,)]) >= 0.005 * total
        assert abs(est - int(counts[(cust,)])) <= 0.001 * total


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y)
    neg = sorted(p for p, y in pairs if not y)
    wins = 0.0
    import bisect
    for p in pos:
        lo, hi = bisect.bisect_left(neg, p), bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_check_outcome_model_ranks_well(spark):
    folder = data_dir("sf0.01")
    scores = {r["quote_ref"]: r["p_pass"] for r in jobs.check_outcome_model(spark, folder).collect()}
    _, rows = duck_rows("WITH v AS (" + CURRENT_QUOTES_SQL + ") SELECT quote_ref, income_check "
                        "FROM v WHERE income_check IS NOT NULL AND income IS NOT NULL AND "
                        "mortgage IS NOT NULL AND bills IS NOT NULL AND loan_value IS NOT NULL "
                        "AND loan_term IS NOT NULL AND load_timestamp >= TIMESTAMP '2025-01-01'",
                        folder)
    assert set(scores) == {r[0] for r in rows}
    assert all(0.0 <= p <= 1.0 and not math.isnan(p) for p in scores.values())
    assert _auc([(scores[q], y == "True") for q, y in rows]) >= 0.80
