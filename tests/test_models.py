"""The six models and the current-quote view against expected-result SQL, on small and odd data."""

from __future__ import annotations

import pytest

from quoteflow.plans import jobs, models_sql
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.stg_loans_build, models_sql.STG_LOANS_SQL),
    (jobs.fact_quote_build, models_sql.FACT_QUOTE_SQL),
    (jobs.dim_applications_build, models_sql.DIM_APPLICATIONS_SQL),
    (jobs.dim_customer_build, models_sql.DIM_CUSTOMER_SQL),
    (jobs.current_quotes, models_sql.CURRENT_QUOTES_SQL),
    (jobs.customer_as_of, models_sql.CUSTOMER_AS_OF_SQL),
    (jobs.application_agg, models_sql.APPLICATION_AGG_SQL),
    (jobs.customer_detail, models_sql.CUSTOMER_DETAIL_SQL),
    (jobs.check_unique, models_sql.CHECK_UNIQUE_SQL),
    (jobs.check_not_null, models_sql.CHECK_NOT_NULL_SQL),
    (jobs.quarantine_bad_rows, models_sql.QUARANTINE_BAD_ROWS_SQL),
    (jobs.quality_report, models_sql.QUALITY_REPORT_SQL),
    (jobs.daily_refresh, models_sql.DAILY_REFRESH_SQL),
    (jobs.resume_refresh, models_sql.DAILY_REFRESH_SQL),
    (jobs.stg_loans_incremental, models_sql.STG_LOANS_INCREMENTAL_SQL),
    (jobs.fact_quote_incremental, models_sql.FACT_QUOTE_INCREMENTAL_SQL),
    (jobs.dim_applications_incremental, models_sql.DIM_APPLICATIONS_INCREMENTAL_SQL),
    (jobs.dim_customer_incremental, models_sql.DIM_CUSTOMER_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_model_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)


@pytest.mark.parametrize("step", ["append_raw", "stg_loans", "dim_customer", "checks"])
def test_refresh_resumed_after_any_step_equals_one_run(spark, small, step):
    from tests.conftest import spark_rows
    assert spark_rows(jobs.resume_refresh(spark, small, stop_after=step)) == \
        spark_rows(jobs.daily_refresh(spark, small))
