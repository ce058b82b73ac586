"""Reports over current quotes against expected-result SQL, on small and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteflow.plans import jobs, reports, reports_sql
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.orphan_previous_loans, reports_sql.ORPHAN_PREVIOUS_LOANS_SQL),
    (jobs.application_outcomes, reports_sql.APPLICATION_OUTCOMES_SQL),
    (jobs.disbursed_loan_register, reports_sql.DISBURSED_LOAN_REGISTER_SQL),
    (jobs.customer_brand_summary, reports_sql.CUSTOMER_BRAND_SUMMARY_SQL),
    (jobs.monthly_brand_kpis, reports_sql.MONTHLY_BRAND_KPIS_SQL),
    (jobs.restated_monthly_kpis, reports_sql.RESTATED_MONTHLY_KPIS_SQL),
    (jobs.daily_quote_volume, reports_sql.DAILY_QUOTE_VOLUME_SQL),
    (jobs.check_pass_rates, reports_sql.CHECK_PASS_RATES_SQL),
    (jobs.reused_application_refs, reports_sql.REUSED_APPLICATION_REFS_SQL),
    (jobs.customer_lifetime_summary, reports_sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (jobs.multi_disbursed_loans, reports_sql.MULTI_DISBURSED_LOANS_SQL),
    (jobs.status_transitions, reports_sql.STATUS_TRANSITIONS_SQL),
    (jobs.customer_attribute_history, reports_sql.CUSTOMER_ATTRIBUTE_HISTORY_SQL),
    (jobs.loan_book_by_month, reports_sql.LOAN_BOOK_BY_MONTH_SQL),
    (jobs.customer_churn_by_brand, reports_sql.CUSTOMER_CHURN_BY_BRAND_SQL),
    (jobs.customer_peak_exposure, reports_sql.CUSTOMER_PEAK_EXPOSURE_SQL),
    (jobs.application_stage_times, reports_sql.APPLICATION_STAGE_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_peak_exposure_of_overlapping_loans(spark):
    """Loans made up for the test: one ends as the next starts, and one is lent on the 31st."""
    rows = [("Q1", "C1", "L1", "Fernway", 500, 1, "2021-01-31 10:00"), ("Q2", "C1", "L2", "Tallow", 300, 12, "2021-02-28 09:59"),
            ("Q3", "C1", "L3", "Tallow", 400, 12, "2021-02-28 10:00"), ("Q4", "C1", "L4", None, 100, 1, "2021-05-01 00:00"),
            ("Q5", "C2", "L5", "Tallow", None, 3, "2021-05-01 00:00"), ("Q6", None, "L6", "Tallow", 9, 3, "2021-05-01 00:00"),
            ("Q7", "C3", "L7", "Tallow", 9, 0, "2021-05-01 00:00")]
    staging = spark.createDataFrame(rows, "quote_ref string, customer_ref string, loan_ref string, brand string, "
                                          "loan_value int, loan_term int, at string").select(
        "*", F.col("at").cast("timestamp_ntz").alias("event_timestamp"), F.lit("Disbursed").alias("status"),
        F.col("at").cast("timestamp_ntz").alias("load_timestamp"), F.lit("New").alias("loan_type"),
        F.lit(None).cast("string").alias("application_ref"))
    found = sorted((r[0], r[1], str(r[2]), r[3], r[4]) for r in reports.customer_peak_exposure(staging).collect())
    assert found == [("C1", 800, "2021-02-28 09:59:00", 2, 2), ("C2", 0, "2021-05-01 00:00:00", 1, 1)]
