"""Checked releases and withdrawn loads, on a small file of two customers."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteflow.functions.cleaning import quarantine_rows
from quoteflow.plans import jobs, models, models_sql, refresh, reports
from quoteflow.sources.warehouse import Warehouse
from tests.conftest import assert_matches_sql, spark_rows
from tests.golden import LOAD_1, LOAD_2, raw_frame, sample_rows

CHECKS = [(1, "stg_loans", "unique", "quote_ref"), (2, "customer_detail", "not_null", "customer_ref")]


def test_release_job_matches_expected_sql(spark, small):
    assert_matches_sql(jobs.release_checked_models(spark, small), models_sql.RELEASE_CHECKED_MODELS_SQL, small)


def test_a_withdrawn_load_leaves_no_trace(spark, tmp_path):
    rows = sample_rows()
    good, bad = raw_frame(spark, rows, LOAD_1), raw_frame(spark, rows, LOAD_2).withColumn("income", F.lit("n/a"))
    late = raw_frame(spark, rows[:1], LOAD_2).withColumn("quote_time", F.lit("31/12/2020 09:00"))
    wh = Warehouse(spark, str(tmp_path))
    for name, batch in (("first", good), ("second", bad.unionByName(late))):
        wh.write_raw_batch(refresh.RAW, batch, name)
    before = refresh.build_replayed(wh, wh.read_raw(refresh.RAW))
    assert "2020-12-31 09:00:00" in {str(r[0]) for r in before.select("event_timestamp").collect()}

    faulty = F.col("load_timestamp") == F.lit(LOAD_2)
    assert spark_rows(refresh.withdraw_loads(wh, faulty)) == spark_rows(models.stg_loans(good))
    assert spark_rows(wh.read_raw(refresh.RAW)) == spark_rows(good)
    assert spark_rows(wh.read(refresh.QUARANTINE)) == spark_rows(quarantine_rows(good))
    assert "first" in wh.raw_batches(refresh.RAW) and "second" not in wh.raw_batches(refresh.RAW)

    versions = wh.versions(refresh.STAGING)
    refresh.withdraw_loads(wh, faulty)
    assert wh.versions(refresh.STAGING) == versions
    # a withdrawn load that is sent again under its own name stays out
    wh.write_raw_batch(refresh.RAW, bad, "second")
    assert spark_rows(wh.read_raw(refresh.RAW)) == spark_rows(good)


def test_first_report_keeps_what_was_known_then(spark):
    """A quote corrected into a later month counts in its first month's first report, and only there."""
    def row(ref, event, load, status="Pass", value="100"):
        return {"quote_ref": ref, "brand": "Tallow", "status": status, "quote_time": event, "loan_ref": f"L{ref}",
                "loan_value": value, "load": load}

    rows = [row("Q1", "10/01/2020 10:00", "2020-01-11"), row("Q2", "20/01/2020 10:00", "2020-01-21", "Disbursed"),
            row("Q1", "05/02/2020 10:00", "2020-02-06"),      # after January's first report of 1 February
            row("Q3", "30/01/2020 10:00", "2020-02-01"), row("Q4", "31/01/2020 10:00", "2020-03-02")]
    text = [c for c in raw_frame(spark, sample_rows(), LOAD_1).columns if c != "load_timestamp"]
    raw = spark.createDataFrame([tuple(r.get(c) for c in [*text, "load"]) for r in rows],
                                ", ".join(f"{c} string" for c in [*text, "load"])) \
        .withColumn("load_timestamp", F.col("load").cast("timestamp")).drop("load")
    found = reports.restated_monthly_kpis(models.stg_loans(raw), raw.select("load_timestamp")).orderBy("month").collect()
    assert [(str(r["month"]), str(r["reported_at"])[:10], r["first_quotes"], r["now_quotes"], r["first_disbursed_value"],
             r["now_disbursed_value"]) for r in found] == [
        ("2020-01-01", "2020-02-01", 3, 3, 100, 100), ("2020-02-01", "2020-03-02", 1, 1, 0, 0)]
