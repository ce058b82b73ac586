"""Approximate summaries: distinct customers, loan value quantiles, heavy customers.

Sketches keep the shuffle small at any scale: theta sketches for distinct
counts and Greenwald-Khanna summaries for quantiles, both merged map-side.
A theta sketch is exact for small groups and has a standard error of about
0.8% above them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the values that a distinct-count sketch keeps.
SKETCH_SIZE = 14
QUANTILE_ACCURACY = 20000


def customers_per_brand(staging: DataFrame) -> DataFrame:
    """``brand, customers_estimate``: distinct non-NULL customers per brand (NULL brand included)."""
    sketch = F.theta_sketch_agg("customer_ref", SKETCH_SIZE)
    return staging.groupBy("brand").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("customers_estimate"))


def loan_value_quantiles(current: DataFrame) -> DataFrame:
    """``brand, loan_term, p50, p90, p99`` of loan value per (brand, term)."""
    q = F.percentile_approx("loan_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = (current.where(F.col("loan_value").isNotNull()).groupBy("brand", "loan_term")
           .agg(q.alias("_q")))
    return per.select("brand", "loan_term", *[F.col("_q")[i].cast("double").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_customers(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of the raw quote rows, with their row counts.

    Row counts per customer are combined map-side, so a customer holding a
    large part of the feed costs one partial count per input partition; the
    total is a scalar subquery evaluated once.
    """
    quotes = raw.where(F.col("quote_ref").isNotNull())
    total = quotes.agg(F.count(F.lit(1))).scalar()
    counts = (quotes.where(F.col("customer_ref").isNotNull()).groupBy("customer_ref")
              .agg(F.count(F.lit(1)).alias("_n")))
    return counts.where(F.col("_n") >= total * share).select(
        "customer_ref", F.col("_n").cast("double").alias("rows_estimate"))
