"""The six lending models: staging, the quote fact, two dimensions and two reports.

Each model is a pure function of its input DataFrames, so it can be built
in full from history, maintained incrementally (see ``incremental``), or
fed by a streaming micro-batch.  Writing is left to the caller.

Rankings used throughout:

* **latest** - greater ``event_timestamp`` wins, a NULL time loses to any
  time, ties go to the greater ``quote_ref``, then the later load;
* **earliest** - least ``event_timestamp``, NULL last, ties to the smaller
  ``quote_ref``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.cleaning import clean_quotes
from quoteflow.operators.ranking import earliest_present_value, earliest_value, top_per_key
from quoteflow.schema import (APPLICATION_AGG_COLUMNS, DIM_APPLICATIONS_COLUMNS,
                              DIM_CUSTOMER_COLUMNS, DISBURSED, FACT_QUOTE_COLUMNS,
                              REPORT_BRANDS, REPORT_LOAN_TYPES, STAGING_COLUMNS)

LATEST = (("event_timestamp", "desc"), ("quote_ref", "desc"), ("load_timestamp", "desc"))
EARLIEST = (("event_timestamp", "asc"), ("quote_ref", "asc"))
LATEST_VERSION = (("event_timestamp", "desc"), ("load_timestamp", "desc"))


def stg_loans(raw: DataFrame) -> DataFrame:
    """Staging: every raw quote row that types cleanly, repeats kept."""
    return clean_quotes(raw)


def fact_quote(staging: DataFrame) -> DataFrame:
    """Commercial terms of every staged quote row."""
    return staging.select(*FACT_QUOTE_COLUMNS)


def dim_applications(staging: DataFrame) -> DataFrame:
    """Status and check history of the staged quotes that have an application."""
    return staging.where(F.col("application_ref").isNotNull()).select(*DIM_APPLICATIONS_COLUMNS)


def dim_customer(staging: DataFrame) -> DataFrame:
    """Each customer's latest finances and contact details (one row per customer_ref)."""
    return top_per_key(staging, ["customer_ref"], LATEST, DIM_CUSTOMER_COLUMNS).select(
        *DIM_CUSTOMER_COLUMNS)


def current_quotes(staging: DataFrame) -> DataFrame:
    """The current version of every quote: its latest staged row by event then load time."""
    return top_per_key(staging, ["quote_ref"], LATEST_VERSION, STAGING_COLUMNS).select(
        *STAGING_COLUMNS)


def application_agg(applications: DataFrame, quotes: DataFrame) -> DataFrame:
    """Latest state per (application, loan), with quote context and series origin.

    Each (application_ref, loan_ref) group - NULL loans forming one group -
    keeps its latest row, which is paired with every quote row of the same
    quote_ref.  ``first_loan_ref_in_series`` copies the previous loan of the
    application's earliest output row, NULL included.
    """
    latest = top_per_key(applications, ["application_ref", "loan_ref"], LATEST,
                         DIM_APPLICATIONS_COLUMNS)
    q = quotes.select("quote_ref", "customer_ref", "brand", "loan_type")
    paired = latest.join(q, "quote_ref")
    origin = (paired.groupBy(F.col("application_ref").alias("_app"))
              .agg(earliest_value("previous_loan_ref", EARLIEST, "first_loan_ref_in_series")))
    out = paired.join(origin, paired["application_ref"] == origin["_app"])
    return out.select(*APPLICATION_AGG_COLUMNS)


def _for_brand(brand: str, column: str):
    """Aggregate: the value of ``column`` on the row of ``brand`` (one row per brand)."""
    return F.max(F.when(F.col("brand") == brand, F.col(column)))


def brand_metrics(applications: DataFrame, quotes: DataFrame,
                  brands: Sequence[str] = REPORT_BRANDS) -> DataFrame:
    """Per customer with applications: disbursed loans by type, first application, first loan
    and number of applications of each brand.

    Application rows are paired with quote rows once, on quote_ref, and
    aggregated per (customer, brand); the brands are then spread into
    columns.  Repeated quote rows are counted before the join, so a quote
    stored many times doesn't multiply its pairs.  A count that finds nothing
    is NULL, never 0.
    """
    q = (quotes.repartition("quote_ref").groupBy("quote_ref", "customer_ref", "brand", "loan_type")
         .agg(F.count(F.lit(1)).alias("copies")))
    pairs = (applications.select("quote_ref", "application_ref", "loan_ref", "status",
                                 "event_timestamp")
             .join(q, "quote_ref"))
    disbursed = (F.col("status") == DISBURSED) & F.col("loan_ref").isNotNull()
    per_brand = pairs.groupBy("customer_ref", "brand").agg(
        *[F.sum(F.when(disbursed & (F.col("loan_type") == t), F.col("copies"))).alias(stem)
          for t, stem in REPORT_LOAN_TYPES],
        earliest_value("application_ref", EARLIEST, "first_application_ref"),
        earliest_present_value("loan_ref", EARLIEST, "first_loan_ref"),
        F.count_distinct("application_ref").alias("total_applications"),
    )
    metrics = []
    for b in brands:
        p = b.lower()
        metrics += [_for_brand(b, stem).alias(f"{p}_total_{stem}_loans")
                    for _, stem in REPORT_LOAN_TYPES]
        metrics += [_for_brand(b, "first_application_ref").alias(f"{p}_first_application_ref"),
                    _for_brand(b, "first_loan_ref").alias(f"{p}_first_loan_ref")]
    metrics += [_for_brand(b, "total_applications").alias(f"{b.lower()}_total_applications")
                for b in brands]
    return per_brand.groupBy("customer_ref").agg(*metrics)


def customer_detail(customers: DataFrame, applications: DataFrame, quotes: DataFrame,
                    brands: Sequence[str] = REPORT_BRANDS) -> DataFrame:
    """One row per customer: its profile and, where it has any, the metrics of the reported brands."""
    wide = brand_metrics(applications, quotes.where(F.col("brand").isin(*brands)), brands)
    profile = customers.select("customer_ref", "income", "mortgage", "bills", "postcode",
                               "phone_number")
    return profile.join(wide, "customer_ref", "left").select(
        *profile.columns, *[c for c in wide.columns if c != "customer_ref"])


def all_models(staging: DataFrame) -> dict[str, DataFrame]:
    """The six models over one staging table, by model name."""
    q, a, c = fact_quote(staging), dim_applications(staging), dim_customer(staging)
    return {"stg_loans": staging, "fact_quote": q, "dim_applications": a, "dim_customer": c,
            "application_agg": application_agg(a, q), "customer_detail": customer_detail(c, a, q)}
