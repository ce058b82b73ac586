"""Load-history audits and raw table operations against expected-result SQL."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quoteflow import runtime
from quoteflow.plans import incremental, jobs, loads_sql, models, refresh
from quoteflow.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql, spark_rows
from tests.golden import LOAD_1, raw_frame, sample_rows

CASES = [
    (jobs.replay_load_history, loads_sql.REPLAY_LOAD_HISTORY_SQL),
    (jobs.late_row_report, loads_sql.LATE_ROW_REPORT_SQL),
    (jobs.load_lag_profile, loads_sql.LOAD_LAG_PROFILE_SQL),
    (jobs.replayed_load_report, loads_sql.REPLAYED_LOAD_REPORT_SQL),
    (jobs.load_log_reconcile, loads_sql.LOAD_LOG_RECONCILE_SQL),
    (jobs.feed_column_profile, loads_sql.FEED_COLUMN_PROFILE_SQL),
    (jobs.purge_expired_customers, loads_sql.PURGE_EXPIRED_CUSTOMERS_SQL),
    (jobs.withdraw_faulty_loads, loads_sql.WITHDRAW_FAULTY_LOADS_SQL),
    (jobs.raw_dedup, loads_sql.RAW_DEDUP_SQL),
    (jobs.staging_drift_report, loads_sql.STAGING_DRIFT_REPORT_SQL),
    (jobs.load_lineage, loads_sql.LOAD_LINEAGE_SQL),
    (jobs.backfill_late_quotes, loads_sql.BACKFILL_LATE_QUOTES_SQL),
    (jobs.partition_raw_by_load_date, loads_sql.PARTITION_RAW_BY_LOAD_DATE_SQL),
    (jobs.load_stamp, loads_sql.LOAD_STAMP_SQL),
    (jobs.raw_create, loads_sql.RAW_CREATE_SQL),
    (jobs.raw_append, loads_sql.RAW_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_load_job_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_replay_equals_applying_each_load_in_turn(spark, small):
    """The one-pass replay equals running the incremental staging step once per load."""
    raw = jobs.source(spark, small, "quote_feed")
    times = sorted(r[0] for r in raw.select("load_timestamp").distinct().collect())
    state = None
    for t in times:
        batch = raw.where(F.col("load_timestamp") == t)
        if state is None:
            state = models.stg_loans(batch).checkpoint()
        else:
            state = incremental.stg_loans_incremental(state, batch).checkpoint()
    assert spark_rows(state) == spark_rows(jobs.replay_load_history(spark, small))


@pytest.mark.parametrize("sent", [0, refresh.SENT_QUOTES])
def test_replaced_quotes_leave_staging_sent_to_every_task_or_shuffled(spark, tmp_path, monkeypatch, sent):
    monkeypatch.setattr(refresh, "SENT_QUOTES", sent)
    rows = sample_rows()
    newer = dict(next(r for r in rows if r.get("quote_ref") == "QT00002"), quote_time="04/09/2030 09:00")  # made up
    wh = Warehouse(spark, str(tmp_path))
    stored = wh.publish_by_period(refresh.STAGING, models.stg_loans(raw_frame(spark, rows, LOAD_1)))
    batch = raw_frame(spark, [newer, newer], LOAD_1 + timedelta(days=40))
    expected = spark_rows(incremental.stg_loans_incremental(stored, batch))
    assert spark_rows(refresh.update_staging(wh, batch, 1)) == expected
    assert sum(r[0] == "QT00002" for r in expected) == 2


def test_tasks_read_no_more_as_tables_grow(spark):
    runtime.configure(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
