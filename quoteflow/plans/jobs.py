"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and the folder that holds the source tables
as Parquet (``quote_feed``, ``quote_batch``, ``feed_loads``, ``feed_config``,
``quality_checks``), runs one piece of the lending data work, and returns
its result as a DataFrame.  Jobs that maintain tables write them to a
fresh warehouse under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import runtime
from quoteflow.functions.cleaning import quarantine_rows
from quoteflow.operators import quality
from quoteflow.operators.incremental import keyed_upsert
from quoteflow.plans import approx, incremental, loads, model, models, release, reports
from quoteflow.plans import refresh as rf
from quoteflow.sources import csv_feed
from quoteflow.sources.warehouse import Warehouse, stamp


def source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _session(spark: SparkSession) -> SparkSession:
    return runtime.configure(spark)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, runtime.new_workspace(spark, label))


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_loans(source(spark, folder, "quote_feed"))


def _stored_staging(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Staging typed once and written, for jobs that read it several times.

    Re-reading the written table costs a column-pruned scan; re-deriving it
    would type every raw row again in each branch of the plan.
    """
    return _warehouse(spark, label).publish(rf.STAGING, _staging(spark, folder))


# -- builds ------------------------------------------------------------------

def stg_loans_build(spark: SparkSession, folder: str) -> DataFrame:
    """Type every raw quote row of the feed history into staging; quarantine bad rows."""
    _session(spark)
    wh = _warehouse(spark, "stg_loans_build")
    raw = source(spark, folder, "quote_feed")
    wh.publish(rf.QUARANTINE, quarantine_rows(raw))
    return wh.publish(rf.STAGING, models.stg_loans(raw))


def fact_quote_build(spark: SparkSession, folder: str) -> DataFrame:
    """Commercial terms of every staged quote."""
    _session(spark)
    wh = _warehouse(spark, "fact_quote_build")
    return wh.publish(rf.FACT, models.fact_quote(_staging(spark, folder)))


def dim_applications_build(spark: SparkSession, folder: str) -> DataFrame:
    """Status and check history of staged quotes that have an application."""
    _session(spark)
    wh = _warehouse(spark, "dim_applications_build")
    return wh.publish(rf.APPLICATIONS, models.dim_applications(_staging(spark, folder)))


def dim_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest finances and contact details."""
    _session(spark)
    wh = _warehouse(spark, "dim_customer_build")
    return wh.publish(rf.CUSTOMERS, models.dim_customer(_staging(spark, folder)))


def application_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state per application and loan, with quote context and series origin."""
    _session(spark)
    wh = _warehouse(spark, "application_agg")
    staging = wh.publish(rf.STAGING, models.stg_loans(source(spark, folder, "quote_feed")))
    report = models.application_agg(models.dim_applications(staging), models.fact_quote(staging))
    return wh.publish(rf.APPLICATION_AGG, report)


def customer_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: per customer, profile plus loans and applications per brand."""
    _session(spark)
    wh = _warehouse(spark, "customer_detail")
    staging = wh.publish(rf.STAGING, models.stg_loans(source(spark, folder, "quote_feed")))
    report = models.customer_detail(models.dim_customer(staging),
                                    models.dim_applications(staging),
                                    models.fact_quote(staging))
    return wh.publish(rf.CUSTOMER_DETAIL, report)


def customer_detail_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report as one lazy plan straight from the raw feed (nothing written)."""
    _session(spark)
    staging = _staging(spark, folder)
    return models.customer_detail(models.dim_customer(staging), models.dim_applications(staging),
                                  models.fact_quote(staging))


def current_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every quote."""
    _session(spark)
    return models.current_quotes(_staging(spark, folder))


AS_OF = datetime(2024, 6, 30, 23, 59, 59, tzinfo=timezone.utc)


def customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension as it stood at the end of 2024-06-30 (UTC), by load time."""
    _session(spark)
    loaded = source(spark, folder, "quote_feed").where(F.col("load_timestamp") <= F.lit(AS_OF))
    return models.dim_customer(models.stg_loans(loaded))


# -- incremental -------------------------------------------------------------

def _seeded(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse holding the feed history as raw and every table built over it."""
    wh = _warehouse(spark, label)
    rf.seed_warehouse(wh, source(spark, folder, "quote_feed"))
    return wh


def _staging_after_batch(wh: Warehouse, spark: SparkSession, folder: str) -> DataFrame:
    batch = source(spark, folder, "quote_batch")
    rf.add_to_quarantine(wh, batch, max(wh.versions(rf.QUARANTINE), default=0))
    return rf.update_staging(wh, batch, wh.versions(rf.STAGING)[-1])


def stg_loans_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Admit the new batch into staging past the event-time mark, replacing rows by quote_ref."""
    _session(spark)
    wh = _warehouse(spark, "stg_loans_incremental")
    wh.publish_by_period(rf.STAGING, models.stg_loans(source(spark, folder, "quote_feed")))
    return _staging_after_batch(wh, spark, folder)


def _structured_incremental(spark: SparkSession, folder: str, table: str, build,
                            label: str) -> DataFrame:
    wh = _warehouse(spark, label)
    staging = wh.publish_by_period(rf.STAGING, _staging(spark, folder))
    wh.publish_by_period(table, build(staging), gathered=True)
    rf.update_staging(wh, source(spark, folder, "quote_batch"), 1)
    return rf.update_from_staging(wh, table, build, 2, 1)


def fact_quote_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update the quote fact from staging rows of loads newer than the stored mark."""
    _session(spark)
    return _structured_incremental(spark, folder, rf.FACT, models.fact_quote,
                                   "fact_quote_incremental")


def dim_applications_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update the application dimension from staging rows of newer loads."""
    _session(spark)
    return _structured_incremental(spark, folder, rf.APPLICATIONS, models.dim_applications,
                                   "dim_applications_incremental")


def dim_customer_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank staged history and upsert winners from the newest loads by customer_ref."""
    _session(spark)
    wh = _warehouse(spark, "dim_customer_incremental")
    staging = wh.publish_by_period(rf.STAGING, _staging(spark, folder))
    stored = wh.publish(rf.CUSTOMERS, models.dim_customer(staging))
    staging = rf.update_staging(wh, source(spark, folder, "quote_batch"), 1)
    return wh.publish(rf.CUSTOMERS, incremental.dim_customer_incremental(stored, staging))


# -- refresh -----------------------------------------------------------------

#: A new warehouse sees one batch, so its run needs no id of its own.
RUN_ID = "batch"


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over stored tables built from the feed history, with the new batch."""
    _session(spark)
    wh = _seeded(spark, folder, "daily_refresh")
    batch = source(spark, folder, "quote_batch")
    return rf.daily_refresh(wh, batch, RUN_ID, source(spark, folder, "quality_checks"))


def resume_refresh(spark: SparkSession, folder: str, stop_after: str = "dim_applications"
                   ) -> DataFrame:
    """A scheduled run stopped after one step and started again with the same batch."""
    _session(spark)
    wh = _seeded(spark, folder, "resume_refresh")
    batch = source(spark, folder, "quote_batch")
    checks = source(spark, folder, "quality_checks")
    try:
        rf.daily_refresh(wh, batch, RUN_ID, checks, stop_after=stop_after)
    except rf.RefreshStopped:
        pass
    return rf.daily_refresh(wh, batch, RUN_ID, checks)


#: Customers without data since then are purged.
RETAINED_FROM = datetime(2022, 1, 1, tzinfo=timezone.utc)


def purge_expired_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after customers without data since 2022 are deleted from it and from all that is built from it."""
    _session(spark)
    wh = _seeded(spark, folder, "before_purge")
    purged = rf.purge_customers(wh, RETAINED_FROM, runtime.new_workspace(spark, "purge_expired_customers"))
    runtime.remove_workspace(spark, wh.root)
    return purged.read_raw(rf.RAW)


#: Loads of the first half of 2024 are withdrawn.
FAULTY_FROM, FAULTY_UNTIL = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 7))


def withdraw_faulty_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after the loads of the first half of 2024 are taken back, as if they had never run."""
    _session(spark)
    wh = _warehouse(spark, "withdraw_faulty_loads")
    wh.write_raw_batch(rf.RAW, source(spark, folder, "quote_feed"), "history")
    rf.build_replayed(wh, wh.read_raw(rf.RAW))
    loaded = F.col("load_timestamp")
    return rf.withdraw_loads(wh, (loaded >= F.lit(FAULTY_FROM)) & (loaded < F.lit(FAULTY_UNTIL)))


def release_checked_models(spark: SparkSession, folder: str) -> DataFrame:
    """Three candidates for the production tables, each released only if all its checks pass.

    The first is built from the feed history, the second leaves out its
    repeated quotes, the third adds the new batch.
    """
    _session(spark)
    history, batch = source(spark, folder, "quote_feed"), source(spark, folder, "quote_batch")
    checks = source(spark, folder, "quality_checks")
    production = _warehouse(spark, "production")
    staging = _staging(spark, folder)
    repeated = quality.check_unique(staging, "quote_ref").select(F.col("value").alias("quote_ref"))
    offered = [staging, staging.join(repeated, "quote_ref", "left_anti"), models.stg_loans(history.unionByName(batch))]
    outcomes = [release.offer(production, _warehouse(spark, f"candidate-{i}"), candidate, checks)
                .select(F.lit(i).alias("candidate"), "*") for i, candidate in enumerate(offered, 1)]
    return reduce(DataFrame.unionByName, outcomes)


# -- checks ------------------------------------------------------------------

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated quote_ref values of staging, with their row counts."""
    _session(spark)
    return quality.check_unique(_staging(spark, folder), "quote_ref")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows without an event time."""
    _session(spark)
    return quality.check_not_null(_staging(spark, folder), "event_timestamp")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All declared key checks on the six models built over the feed history."""
    _session(spark)
    wh = _warehouse(spark, "quality_report")
    release.build_models(wh, _staging(spark, folder))
    return rf.run_checks(wh, source(spark, folder, "quality_checks"))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw quote row that cannot be typed, with its failing columns."""
    _session(spark)
    wh = _warehouse(spark, "quarantine_bad_rows")
    return wh.publish(rf.QUARANTINE, quarantine_rows(source(spark, folder, "quote_feed")))


# -- reports over current quotes --------------------------------------------

def _current(spark: SparkSession, folder: str) -> DataFrame:
    return models.current_quotes(_staging(spark, folder))


def orphan_previous_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-loan references that name no known loan."""
    _session(spark)
    return reports.orphan_previous_loans(_current(spark, folder))


def application_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per application with its status trail and outcome."""
    _session(spark)
    return reports.application_outcomes(_current(spark, folder))


def disbursed_loan_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loan with terms, disbursal, cancellation and time to disbursal."""
    _session(spark)
    return reports.disbursed_loan_register(_current(spark, folder))


def customer_brand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and brand: quotes, applications, disbursed loans, firsts."""
    _session(spark)
    return reports.customer_brand_summary(_current(spark, folder))


def monthly_brand_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly funnel per brand."""
    _session(spark)
    return reports.monthly_brand_kpis(_current(spark, folder))


def restated_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's brand figures as first reported and as they stand now."""
    _session(spark)
    return reports.restated_monthly_kpis(_stored_staging(spark, folder, "restated_monthly_kpis"),
                                         source(spark, folder, "quote_feed").select("load_timestamp"))


def daily_quote_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of current quotes by brand and status."""
    _session(spark)
    return reports.daily_quote_volume(_current(spark, folder))


def check_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pass rates of the three affordability checks per brand."""
    _session(spark)
    return reports.check_pass_rates(_current(spark, folder))


def reused_application_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Application refs shared across customers, brands, loan types or loans."""
    _session(spark)
    return reports.reused_application_refs(_current(spark, folder))


def loan_book_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly loan book per brand: loans opened, matured and live, and the amount lent on live loans."""
    _session(spark)
    return reports.loan_book_by_month(models.current_quotes(
        _stored_staging(spark, folder, "loan_book_by_month")))


def customer_churn_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and month: borrowers so far, and those who have stayed away for over a year."""
    _session(spark)
    return reports.customer_churn_by_brand(models.current_quotes(
        _stored_staging(spark, folder, "customer_churn_by_brand")))


def customer_peak_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The most that each customer had on loan at one time, and when."""
    _session(spark)
    return reports.customer_peak_exposure(_stored_staging(spark, folder, "customer_peak_exposure"))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer lifetime figures."""
    _session(spark)
    return reports.customer_lifetime_summary(_current(spark, folder))


def multi_disbursed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans recorded as disbursed on more than one staged row."""
    _session(spark)
    return reports.multi_disbursed_loans(_staging(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How applications move between statuses, per brand."""
    _session(spark)
    return reports.status_transitions(_current(spark, folder))


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history of each customer's finances and contact details."""
    _session(spark)
    return reports.customer_attribute_history(_current(spark, folder))


def loan_chain_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's top-up chain followed back to its origin, with the chain depth."""
    _session(spark)
    return reports.loan_chain_origin(_current(spark, folder))


def application_agg_series_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The application report with the true first loan of each top-up chain."""
    _session(spark)
    staging = _stored_staging(spark, folder, "application_agg_series_origin")
    report = models.application_agg(models.dim_applications(staging), models.fact_quote(staging))
    origins = reports.loan_chain_origin(models.current_quotes(staging))
    return reports.application_agg_series_origin(report, origins)


# -- load history audits -----------------------------------------------------

def replay_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Staging as the daily process leaves it after every load of the history, in order."""
    _session(spark)
    wh = _warehouse(spark, "replay_load_history")
    raw = source(spark, folder, "quote_feed")
    wh.publish(rf.QUARANTINE, quarantine_rows(raw))
    typed = wh.publish("staging.typed_history", models.stg_loans(raw))
    return wh.publish(rf.STAGING, loads.replay_load_history(typed))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quote rows the daily event-time mark drops, and why."""
    _session(spark)
    return loads.late_row_report(_stored_staging(spark, folder, "late_row_report"))


def load_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows, event-time range, median lag and rows behind the previous load."""
    _session(spark)
    return loads.load_lag_profile(_stored_staging(spark, folder, "load_lag_profile"))


def replayed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded more than once and the raw rows each repeat added."""
    _session(spark)
    return loads.replayed_load_report(source(spark, folder, "feed_loads"),
                                      source(spark, folder, "quote_feed"))


def load_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The loader's log reconciled with the raw rows actually present."""
    _session(spark)
    return loads.load_log_reconcile(source(spark, folder, "feed_loads"),
                                    source(spark, folder, "quote_feed"),
                                    source(spark, folder, "quote_batch"))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every raw column per load."""
    _session(spark)
    return loads.feed_column_profile(source(spark, folder, "quote_feed"))


def raw_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The raw history compacted: one row per distinct raw row, at its first load."""
    _session(spark)
    wh = _warehouse(spark, "raw_dedup")
    return wh.publish(rf.RAW, loads.raw_dedup(source(spark, folder, "quote_feed")))


def staging_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes whose incrementally kept staging rows differ from a full rebuild."""
    _session(spark)
    wh = _warehouse(spark, "staging_drift_report")
    stored = wh.publish(rf.STAGING, _staging(spark, folder))
    batch = wh.publish("staging.new_batch", models.stg_loans(source(spark, folder, "quote_batch")))
    kept = keyed_upsert(stored, incremental.newer_events(stored, batch), ["quote_ref"])
    return loads.staging_drift(kept, stored.unionByName(batch))


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every load: its files, and where its rows stand."""
    _session(spark)
    return loads.load_lineage(source(spark, folder, "quote_feed"), source(spark, folder, "feed_loads"))


def backfill_late_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report after the quotes that daily runs dropped as late were put back."""
    _session(spark)
    wh = _warehouse(spark, "backfill_late_quotes")
    wh.write_raw_batch(rf.RAW, source(spark, folder, "quote_feed"), "history")
    typed = wh.publish("staging.typed_history", models.stg_loans(wh.read_raw(rf.RAW)))
    rf.build_structured(wh, wh.publish_by_period(rf.STAGING, loads.replay_load_history(typed)))
    return rf.backfill_late_quotes(wh)


def partition_raw_by_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table rewritten partitioned by load date, read back."""
    _session(spark)
    target = runtime.new_workspace(spark, "partition_raw_by_load_date") + "/raw/quote_feed"
    dated = loads.with_load_date(source(spark, folder, "quote_feed"))
    dated.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(target)
    back = spark.read.parquet(target)
    return back.withColumn("load_date", F.col("load_date").cast("date"))


# -- raw table operations ----------------------------------------------------

BATCH_TIME = datetime(2027, 1, 5, 6, 0, 0, tzinfo=timezone.utc)


def load_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The new batch's rows stamped with one load time (2027-01-05 06:00 UTC)."""
    _session(spark)
    batch = source(spark, folder, "quote_batch").drop("load_timestamp")
    return stamp(batch, BATCH_TIME)


def raw_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw table (and its schema) from the batch as the first load."""
    _session(spark)
    wh = _warehouse(spark, "raw_create")
    batch = source(spark, folder, "quote_batch")
    return csv_feed.create_raw(wh, rf.RAW, batch, "first")


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the batch to the raw table holding the feed history, by position, checked."""
    _session(spark)
    wh = _warehouse(spark, "raw_append")
    csv_feed.create_raw(wh, rf.RAW, source(spark, folder, "quote_feed"), "history")
    return csv_feed.append_raw(wh, rf.RAW, source(spark, folder, "quote_batch"), "batch")


# -- approximate and learned ---------------------------------------------------

def approx_customers_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per brand (exact where a brand is small)."""
    _session(spark)
    return approx.customers_per_brand(_staging(spark, folder))


def approx_loan_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan value per brand and term."""
    _session(spark)
    return approx.loan_value_quantiles(_current(spark, folder))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of the raw quote rows, with their row counts."""
    _session(spark)
    return approx.heavy_customers(source(spark, folder, "quote_feed"))


def check_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Income check pass probability for quotes loaded from 2025, learned from earlier ones."""
    _session(spark)
    return model.check_outcome_model(_current(spark, folder))


def top_up_chain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain-starting loan: top-ups leading back to it, depth, disbursals and value."""
    _session(spark)
    current = models.current_quotes(_stored_staging(spark, folder, "top_up_chain_summary"))
    return reports.top_up_chain_summary(reports.loan_chain_origin(current),
                                        reports.disbursed_loan_register(current))


def application_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes between consecutive application statuses, per brand: count, median, maximum."""
    _session(spark)
    return reports.application_stage_times(_current(spark, folder))
