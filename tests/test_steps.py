"""Individual model steps against expected-result SQL, on small and odd data."""

from __future__ import annotations

import pytest

from quoteflow.plans import steps, steps_sql
from tests.conftest import assert_matches_sql

CASES = [(getattr(steps, name), getattr(steps_sql, name.upper() + "_SQL")) for name in (
    "null_sentinel", "cast_string", "cast_int", "cast_boolean", "parse_timestamp",
    "cast_timestamp", "filter_not_null", "filter_equals", "inner_join", "scalar_subquery_filter",
    "group_count", "group_count_distinct", "group_distinct", "global_max", "coalesce_default",
    "pivot_metrics", "latest_per_nullable_key", "first_application", "first_loan",
    "first_value_in_series", "hwm_event_time", "hwm_load_time", "hwm_inclusive")]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_step_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)
