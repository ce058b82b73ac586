"""The individual steps of the lending models, each runnable on its own.

The models in ``models`` and ``incremental`` are compositions of a few
kinds of step: typing a raw column, filtering, joining applications to
quotes, grouping and counting, picking the latest or earliest row of a
group, comparing with a high-water mark, and upserting by key.  Each job
here runs one such step over the feed so it can be inspected, timed and
tested on its own.  All take ``(spark, folder)`` like the jobs in ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.cleaning import (parse_bool, parse_int, parse_quote_time,
                                          utc_wall_clock, without_sentinel)
from quoteflow.operators.incremental import admit_after, high_water_mark
from quoteflow.operators.ranking import earliest_present_value, earliest_value, top_per_key
from quoteflow.plans import incremental, models, refresh
from quoteflow.plans.jobs import _session, _staging, _warehouse, source
from quoteflow.plans.models import EARLIEST, LATEST
from quoteflow.schema import DIM_APPLICATIONS_COLUMNS, DISBURSED, STAGING_SPEC

SENTINEL_COLUMNS = tuple(s.raw for s in STAGING_SPEC if s.sentinel)
TEXT_COLUMNS = tuple(s.name for s in STAGING_SPEC if s.kind == "text")
INT_COLUMNS = tuple(s for s in STAGING_SPEC if s.kind == "int")
BOOL_COLUMNS = tuple(s for s in STAGING_SPEC if s.kind == "bool")


def _raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return source(spark, folder, "quote_feed").where(F.col("quote_ref").isNotNull())


# -- scalar steps over raw quote rows -----------------------------------------

def null_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """The nine sentinel columns of every raw quote row with the text ``Null`` made NULL."""
    _session(spark)
    return _raw_quotes(spark, folder).select(
        "quote_ref", *[without_sentinel(F.col(c)).alias(c) for c in SENTINEL_COLUMNS])


def cast_string(spark: SparkSession, folder: str) -> DataFrame:
    """The text columns of staging, unchanged text (phone numbers keep leading zeros)."""
    _session(spark)
    return _staging(spark, folder).select(*TEXT_COLUMNS)


def _source_text(spec):
    col = F.col(spec.raw)
    return without_sentinel(col) if spec.sentinel else col


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """The eight whole-number columns of every raw quote row, NULL where a value does not convert."""
    _session(spark)
    return _raw_quotes(spark, folder).select(
        "quote_ref", *[parse_int(_source_text(s)).alias(s.name) for s in INT_COLUMNS])


def cast_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The three check results of every raw quote row as booleans (NULL when absent or not TRUE/FALSE)."""
    _session(spark)
    return _raw_quotes(spark, folder).select(
        "quote_ref", *[parse_bool(without_sentinel(F.col(s.raw))).alias(s.name)
                       for s in BOOL_COLUMNS])


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw quote row's time text and its parsed zoneless event time."""
    _session(spark)
    return _raw_quotes(spark, folder).select(
        "quote_ref", "quote_time", parse_quote_time(F.col("quote_time")).alias("event_timestamp"))


def cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw quote row's load time as a zoneless UTC wall-clock time."""
    _session(spark)
    return _raw_quotes(spark, folder).select(
        "quote_ref", utc_wall_clock(F.col("load_timestamp")).alias("load_timestamp"))


# -- filters and joins ------------------------------------------------------------

def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged quotes that have an application."""
    _session(spark)
    return _staging(spark, folder).where(F.col("application_ref").isNotNull())


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Staged disbursed rows of brand Fernway and loan type New."""
    _session(spark)
    return _staging(spark, folder).where(
        (F.col("status") == DISBURSED) & (F.col("brand") == "Fernway")
        & (F.col("loan_type") == "New"))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    staging = _staging(spark, folder)
    apps = models.dim_applications(staging).select(
        "quote_ref", "application_ref", "loan_ref", "status", "event_timestamp")
    quotes = models.fact_quote(staging).select("quote_ref", "customer_ref", "brand", "loan_type")
    return apps.join(quotes, "quote_ref")


def inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows paired with every quote row of the same quote_ref."""
    _session(spark)
    return _pairs(spark, folder)


def left_join_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with its brand metrics attached; customers without any get NULLs."""
    _session(spark)
    staging = _staging(spark, folder)
    return models.customer_detail(models.dim_customer(staging), models.dim_applications(staging),
                                  models.fact_quote(staging))


def scalar_subquery_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Typed batch rows loaded after the newest load of the stored staging table."""
    _session(spark)
    stored = _staging(spark, folder)
    batch = models.stg_loans(source(spark, folder, "quote_batch"))
    return batch.where(F.col("load_timestamp") > high_water_mark(stored, "load_timestamp"))


# -- aggregations ---------------------------------------------------------------

def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Disbursed pairs with a loan, counted per customer, loan type and brand (rows, not loans)."""
    _session(spark)
    pairs = _pairs(spark, folder)
    return (pairs.where(F.col("loan_ref").isNotNull() & (F.col("status") == DISBURSED))
            .groupBy("customer_ref", "loan_type", "brand")
            .agg(F.count("loan_ref").alias("disbursed_loans")))


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct applications per customer and brand."""
    _session(spark)
    return (_pairs(spark, folder).groupBy("customer_ref", "brand")
            .agg(F.count_distinct("application_ref").alias("total_applications")))


def group_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (customer, brand, application, event time) combinations of the pairs."""
    _session(spark)
    return _pairs(spark, folder).select("customer_ref", "brand", "application_ref",
                                        "event_timestamp").distinct()


def global_max(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table's high-water marks: greatest event time and greatest load time."""
    _session(spark)
    return _staging(spark, folder).agg(F.max("event_timestamp").alias("max_event_timestamp"),
                                       F.max("load_timestamp").alias("max_load_timestamp"))


def coalesce_default(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension's load-time mark, 1900-01-01 when it has none."""
    _session(spark)
    customers = models.dim_customer(_staging(spark, folder))
    return customers.agg(F.coalesce(F.max("load_timestamp"), F.lit(
        incremental.EPOCH_FLOOR).cast("timestamp_ntz")).alias("mark"))


def pivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer with applications, the twelve brand-by-type metric columns."""
    _session(spark)
    staging = _staging(spark, folder)
    return models.brand_metrics(models.dim_applications(staging), models.fact_quote(staging)).where(
        F.col("customer_ref").isNotNull())


# -- top-1 per group --------------------------------------------------------------

def latest_per_nullable_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest application row per (application_ref, loan_ref); NULL loans form one group."""
    _session(spark)
    apps = models.dim_applications(_staging(spark, folder))
    return top_per_key(apps, ["application_ref", "loan_ref"], LATEST,
                       DIM_APPLICATIONS_COLUMNS).select(*DIM_APPLICATIONS_COLUMNS)


def first_application(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's earliest application per brand."""
    _session(spark)
    return (_pairs(spark, folder).groupBy("customer_ref", "brand")
            .agg(earliest_value("application_ref", EARLIEST, "first_application_ref")))


def first_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's earliest loan per brand, whatever its status."""
    _session(spark)
    return (_pairs(spark, folder).where(F.col("loan_ref").isNotNull())
            .groupBy("customer_ref", "brand")
            .agg(earliest_present_value("loan_ref", EARLIEST, "first_loan_ref")))


def first_value_in_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per application report row, the previous loan of its application's earliest row."""
    _session(spark)
    staging = _staging(spark, folder)
    report = models.application_agg(models.dim_applications(staging), models.fact_quote(staging))
    return report.select("quote_ref", "application_ref", "first_loan_ref_in_series")


# -- incremental admission ---------------------------------------------------------

def hwm_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Typed batch rows strictly past the stored staging's greatest event time."""
    _session(spark)
    return incremental.stg_loans_delta(_staging(spark, folder),
                                       source(spark, folder, "quote_batch"))


def hwm_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows (after the batch) from loads strictly newer than the stored fact's newest load."""
    _session(spark)
    staging = _staging(spark, folder)
    after = incremental.stg_loans_incremental(staging, source(spark, folder, "quote_batch"))
    stored = models.fact_quote(staging)
    return admit_after(after, "load_timestamp", high_water_mark(stored, "load_timestamp"))


def hwm_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Customer winners of all staged history (after the batch) loaded at or after the stored mark."""
    _session(spark)
    staging = _staging(spark, folder)
    after = incremental.stg_loans_incremental(staging, source(spark, folder, "quote_batch"))
    stored = models.dim_customer(staging)
    mark = F.coalesce(high_water_mark(stored, "load_timestamp"),
                      F.lit(incremental.EPOCH_FLOOR).cast("timestamp_ntz"))
    return admit_after(models.dim_customer(after), "load_timestamp", mark, inclusive=True)



# -- tables -------------------------------------------------------------------------

def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Staging written to a warehouse table and scanned back from it."""
    _session(spark)
    wh = _warehouse(spark, "table_scan")
    wh.publish(refresh.STAGING, _staging(spark, folder))
    return wh.read(refresh.STAGING)


def table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report rebuilt twice into one table; the second build replaces the first."""
    _session(spark)
    wh = _warehouse(spark, "table_rebuild")
    staging = wh.publish(refresh.STAGING, _staging(spark, folder))
    for _ in range(2):
        wh.publish(refresh.CUSTOMER_DETAIL, models.customer_detail(
            models.dim_customer(staging), models.dim_applications(staging),
            models.fact_quote(staging)))
    return wh.read(refresh.CUSTOMER_DETAIL)
