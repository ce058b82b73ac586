"""Plan shape: built-in expressions only, two joins in the flagship report, no dependence
on partitioning, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

from quoteflow.plans import jobs, models, reports
from tests.conftest import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _models(spark, folder):
    s = models.stg_loans(jobs.source(spark, folder, "quote_feed"))
    c, a, q = models.dim_customer(s), models.dim_applications(s), models.fact_quote(s)
    return {"stg_loans": s, "fact_quote": q, "dim_applications": a, "dim_customer": c,
            "application_agg": models.application_agg(a, q),
            "customer_detail": models.customer_detail(c, a, q),
            "current_quotes": models.current_quotes(s),
            "customer_brand_summary": reports.customer_brand_summary(models.current_quotes(s))}


def test_no_python_in_model_plans(spark, small):
    for name, df in _models(spark, small).items():
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan \
            and "ArrowEvalPython" not in plan, name


def test_flagship_report_has_two_joins(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(_models(spark, small)["customer_detail"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    joins = sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin",
                                        "ShuffledHashJoin", "BroadcastNestedLoopJoin"))
    assert joins == 2


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = _models(spark, odd)
            outs.append({k: spark_rows(m[k]) for k in ("customer_detail", "application_agg",
                                                        "dim_customer")})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    df = jobs.source(spark, small, "quote_feed").where("brand = 'Tallow'").select("quote_ref")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(brand), EqualTo(brand,Tallow)]" in plan
    assert "ReadSchema: struct<quote_ref:string,brand:string>" in plan
