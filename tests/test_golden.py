"""The models on a small file of two customers, one load and several load sequences."""

from __future__ import annotations

from pyspark.sql import functions as F
from quoteflow.plans import incremental, models, refresh
from quoteflow.sources.warehouse import Warehouse
from tests.golden import ANNA, BEN, LOAD_1, LOAD_2, QUOTES, raw_frame, sample_rows


def _build(raw):
    s = models.stg_loans(raw)
    a, q, c = models.dim_applications(s), models.fact_quote(s), models.dim_customer(s)
    return s, a, q, c, models.application_agg(a, q), models.customer_detail(c, a, q)


def _without_load_time(df):
    return sorted(df.drop("load_timestamp").collect())


def test_one_load(spark):
    raw = raw_frame(spark, sample_rows(), LOAD_1)
    s, a, q, c, agg, detail = _build(raw)
    assert s.count() == QUOTES == 10 and s.where(F.col("status") == "Null").count() == 2
    assert q.count() == 10 and a.count() == 8 and c.count() == 2
    # of application AP71A's two rows without a loan only the later one is left
    assert {r["quote_ref"]: r["first_loan_ref_in_series"] for r in agg.collect()} == {
        "QT00003": None, "QT00004": None, "QT00006": None, "QT00007": "LN710", "QT00008": "LN710",
        "QT00009": None, "QT00010": None}
    found = {r["customer_ref"]: {k: v for k, v in r.asDict().items() if v is not None} for r in detail.collect()}
    contact = {"mortgage": 95000, "bills": 640, "postcode": "ZX9 8YW", "phone_number": "07000111222"}
    assert found == {
        ANNA: contact | {
            "customer_ref": ANNA, "income": 23500, "tallow_total_new_loans": 1, "tallow_total_topup_loans": 1,
            "tallow_first_application_ref": "AP71A", "tallow_first_loan_ref": "LN710",
            "tallow_total_applications": 2},
        BEN: contact | {
            "customer_ref": BEN, "income": 31000, "fernway_total_new_loans": 1,
            "fernway_first_application_ref": "AP72A", "fernway_first_loan_ref": "LN721",
            "fernway_total_applications": 2, "tallow_first_application_ref": "AP72B",
            "tallow_first_loan_ref": "LN720", "tallow_total_applications": 1}}


def test_replayed_file_changes_nothing_after_raw(spark):
    rows = sample_rows()
    first = models.stg_loans(raw_frame(spark, rows, LOAD_1))
    again = incremental.stg_loans_incremental(first, raw_frame(spark, rows, LOAD_2))
    assert sorted(first.collect()) == sorted(again.collect())


def test_ordered_split_equals_one_load(spark):
    rows = sample_rows()
    first = models.stg_loans(raw_frame(spark, rows[:7], LOAD_1))
    assert first.count() == 6
    both = incremental.stg_loans_incremental(first, raw_frame(spark, rows[7:], LOAD_2))
    whole = models.stg_loans(raw_frame(spark, rows, LOAD_1))
    assert _without_load_time(both) == _without_load_time(whole)


def test_late_and_equal_time_rows_are_lost(spark):
    rows = sample_rows()
    late = next(r for r in rows if r["quote_ref"] == "QT00008")
    equal = dict(rows[-2], quote_ref="QT00099")
    first = models.stg_loans(raw_frame(spark, [r for r in rows if r is not late], LOAD_1))
    after = incremental.stg_loans_incremental(first, raw_frame(spark, [late, equal], LOAD_2))
    assert first.count() == after.count() == 9
    detail = models.customer_detail(models.dim_customer(after), models.dim_applications(after),
                                    models.fact_quote(after)).where(F.col("customer_ref") == ANNA).first()
    assert detail["tallow_total_topup_loans"] is None and detail["tallow_total_applications"] == 2


def test_correction_past_the_mark_replaces_the_quote(spark):
    rows = {r["quote_ref"]: r for r in sample_rows()}
    first = models.stg_loans(raw_frame(spark, rows.values(), LOAD_1))
    fix = dict(rows["QT00005"], income="32500", quote_time="03/09/2020 13:06")
    stale = dict(rows["QT00006"], status="Pass")
    after = incremental.stg_loans_incremental(first, raw_frame(spark, [fix, stale], LOAD_2))
    got = {r["quote_ref"]: r for r in after.collect()}
    assert len(got) == after.count() == 10
    assert got["QT00005"]["income"] == 32500 and got["QT00006"]["status"] == "Fail"


def test_empty_target_admits_every_row(spark):
    rows = sample_rows()
    empty = models.stg_loans(raw_frame(spark, [r for r in rows if not r["quote_ref"]], LOAD_1))
    assert empty.count() == 0
    assert incremental.stg_loans_incremental(empty, raw_frame(spark, rows, LOAD_2)).count() == 10


def test_new_warehouse_and_empty_batch(spark, tmp_path):
    """The first run builds every table; a run without rows leaves the models as they are."""
    wh = Warehouse(spark, str(tmp_path))
    raw = raw_frame(spark, sample_rows(), LOAD_1)
    checks = spark.createDataFrame([(1, "stg_loans", "unique", "quote_ref")],
                                   "check_id long, model_name string, check_type string, column_name string")
    first = refresh.daily_refresh(wh, raw, "one", checks).collect()
    tables = {t: sorted(map(str, wh.read(t).collect())) for t in refresh.MODEL_TABLES.values()}
    assert len(first) == 2 and len(tables[refresh.STAGING]) == 10
    refresh.daily_refresh(wh, raw.limit(0), "two", checks)
    assert tables == {t: sorted(map(str, wh.read(t).collect())) for t in tables}


def test_bad_values_quarantine_quote_rows_but_not_junk(spark):
    from quoteflow.functions.cleaning import quarantine_rows

    rows = sample_rows()
    # made-up malformed values for the test
    bad = [dict(rows[0], quote_ref="QT09001", income="1.5"),
           dict(rows[0], quote_ref="QT09002", quote_time="31/02/2020 07:05",
                loan_value="3000000000"),
           dict(rows[0], quote_ref="QT09003", income_check="maybe", application_ref="NULL"),
           dict(rows[0], quote_ref="QT09004", bills="12\n")]
    raw = raw_frame(spark, rows + bad, LOAD_1)
    staged = {r["quote_ref"] for r in models.stg_loans(raw).collect()}
    assert not staged & {"QT09001", "QT09002", "QT09003", "QT09004"}
    q = {r["quote_ref"]: (r["bad_columns"], r["raw_values"])
         for r in quarantine_rows(raw).collect()}
    assert q == {"QT09001": (["income"], ["1.5"]),
                 "QT09002": (["event_timestamp", "loan_value"],
                             ["31/02/2020 07:05", "3000000000"]),
                 "QT09003": (["income_check"], ["maybe"]),
                 "QT09004": (["bills"], ["12\n"])}


def test_edge_rows(spark):
    """Made-up rows for the report's edge cases."""
    rows = sample_rows()
    base = next(r for r in rows if r.get("quote_ref") == "QT00001")
    extra = [
        # a second customer with quotes but no application
        dict(base, quote_ref="QT08001", customer_ref="C00000000002"),
        # a third brand and an unlisted loan type still count as applications
        dict(base, quote_ref="QT08002", customer_ref="C00000000003", brand="Orrin",
             application_ref="AP1", status="Pass"),
        dict(base, quote_ref="QT08003", customer_ref="C00000000003", brand="Tallow",
             loan_type="Refi", application_ref="AP2", status="Pass"),
        # a cancelled loan before a disbursed one; one loan on two disbursed rows
        dict(base, quote_ref="QT08004", customer_ref="C00000000004", application_ref="AP3",
             loan_ref="LX1", status="Cancelled", quote_time="01/01/2020 10:00"),
        dict(base, quote_ref="QT08005", customer_ref="C00000000004", application_ref="AP3",
             loan_ref="LX2", status="Disbursed", quote_time="02/01/2020 10:00"),
        dict(base, quote_ref="QT08006", customer_ref="C00000000004", application_ref="AP3",
             loan_ref="LX2", status="Disbursed", quote_time="03/01/2020 10:00"),
        # an empty time and the capital-letter text NULL, which is not the sentinel
        dict(base, quote_ref="QT08007", customer_ref="C00000000005", application_ref="NULL",
             status="Pass", quote_time=None),
    ]
    s, a, q, c, agg, detail = _build(raw_frame(spark, rows + extra, LOAD_1))
    got = {r["customer_ref"]: r.asDict() for r in detail.collect()}
    assert all(v is None for k, v in got["C00000000002"].items()
               if k.startswith(("fernway_", "tallow_")))
    assert got["C00000000003"]["tallow_total_applications"] == 1
    assert not any(k.startswith("orrin_") for k in got["C00000000003"])
    c4 = got["C00000000004"]
    assert c4["tallow_first_loan_ref"] == "LX1" and c4["tallow_total_new_loans"] == 2
    c5 = got["C00000000005"]
    assert c5["tallow_first_application_ref"] == "NULL"
