"""The scheduled data work: full builds and the daily refresh of all tables.

A **full build** types the whole raw history and writes every model.  A
**daily refresh** appends one new raw batch, maintains staging, the fact
and the dimensions incrementally, rebuilds the two reports, and runs the
declared key checks.

The refresh is restartable.  At its start it records which version of
every table it reads and which version each step will write; every step
then reads only those pinned inputs and writes its pinned output version,
and a marker records each finished step.  Restarting a stopped run with
the same batch skips finished steps and redoes the rest from the same
inputs, so the result equals one uninterrupted run.  The raw append is
keyed by the batch id, so a batch can never be appended twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteflow import runtime
from quoteflow.functions.cleaning import quarantine_rows
from quoteflow.operators.quality import enforce, quality_report
from quoteflow.plans import incremental, loads, models
from quoteflow.schema import RAW_COLUMNS
from quoteflow.sources.csv_feed import read_quote_csv
from quoteflow.sources.feeds import mounted
from quoteflow.sources.warehouse import (LOAD_PERIOD, Warehouse, batch_id_for, load_date, stamp,
                                         stored_period)

RAW = "raw.quote_feed"
STAGING = "staging.stg_loans"
QUARANTINE = "staging.quarantine"
FACT = "structured.fact_quote"
APPLICATIONS = "structured.dim_applications"
CUSTOMERS = "structured.dim_customer"
APPLICATION_AGG = "presentation.application_agg"
CUSTOMER_DETAIL = "presentation.customer_detail"
CHECK_REPORT = "quality.check_report"

# Names the declared checks use for the six models.
MODEL_TABLES = {
    "stg_loans": STAGING,
    "fact_quote": FACT,
    "dim_applications": APPLICATIONS,
    "dim_customer": CUSTOMERS,
    "application_agg": APPLICATION_AGG,
    "customer_detail": CUSTOMER_DETAIL,
}

REFRESH_STEPS = ("append_raw", "stg_loans", "fact_quote", "dim_applications",
                 "dim_customer", "application_agg", "customer_detail", "checks")


#: So many replaced quotes at most are sent to every task; they take about 300 MB there.
SENT_QUOTES = 3_000_000


class RefreshStopped(RuntimeError):
    """A refresh was stopped on request after the named step."""


def replace_quotes(wh: Warehouse, table: str, delta: DataFrame, stored: int,
                   version: int | None = None) -> DataFrame:
    """The stored version with the rows of ``delta`` in place of all rows of their quotes.

    New loads get a folder per date.  Of the stored periods only those that
    hold replaced rows, or the same dates, are written again; finding them
    reads one column of the table.  Their list is bounded by the calendar.
    While the replaced quotes are few enough to be sent to every task, stored
    rows are not shuffled: they lie together by period already.
    """
    new, folders = delta.withColumn(LOAD_PERIOD, load_date()), wh.periods(table, stored)
    if not folders:
        return wh.publish_by_period(table, new, version)
    keys = delta.select(F.col("quote_ref").alias("_new")).distinct()
    held = wh.read(table, stored).select("quote_ref", stored_period().alias(LOAD_PERIOD))
    replaced = runtime.written(held.join(keys, held["quote_ref"].eqNullSafe(keys["_new"]), "left_semi"), "replaced")
    touched = {r[0] for r in new.select(LOAD_PERIOD).union(replaced.select(LOAD_PERIOD)).distinct().collect()}
    kept = {period: folder for period, folder in folders.items() if period not in touched}
    if not touched & folders.keys():
        return wh.publish_by_period(table, new, version, kept=kept)
    old = wh.read_periods(table, stored, touched).select("*", stored_period().alias(LOAD_PERIOD))
    gone = replaced.select(F.col("quote_ref").alias("_gone")).distinct()
    few = replaced.count() <= SENT_QUOTES
    rows = old.join(F.broadcast(gone) if few else gone, old["quote_ref"].eqNullSafe(gone["_gone"]), "left_anti")
    if few:
        new = new.hint("rebalance", LOAD_PERIOD)
    return wh.publish_by_period(table, rows.unionByName(new.select(*rows.columns)), version, kept=kept, gathered=few)


def add_to_quarantine(wh: Warehouse, raw_batch: DataFrame, stored: int, version: int | None = None) -> DataFrame:
    """Add a batch's rows that cannot be typed to the stored quarantine (version 0: none yet), in files of their own."""
    return wh.publish_by_period(QUARANTINE, quarantine_rows(raw_batch).withColumn(LOAD_PERIOD, load_date()), version,
                                kept=wh.periods(QUARANTINE, stored) if stored else None)


def update_staging(wh: Warehouse, raw_batch: DataFrame, stored: int,
                   version: int | None = None) -> DataFrame:
    """Admit a raw batch into the stored staging, past its event-time mark."""
    delta = incremental.stg_loans_delta(wh.read(STAGING, stored), raw_batch)
    return replace_quotes(wh, STAGING, delta, stored, version)


def update_from_staging(wh: Warehouse, table: str, select: Callable[[DataFrame], DataFrame],
                        staging: int, stored: int, version: int | None = None) -> DataFrame:
    """Bring the fact or the applications up to date with staging rows of newer loads.

    The newest stored load lies in the table's last month, so both tables are
    read from that month on.
    """
    last = max(wh.periods(table, stored), default="")[:len("2024-05")]
    stored_rows, recent = (wh.read_periods(t, v, [p for p in wh.periods(t, v) if p >= last])
                           for t, v in ((table, stored), (STAGING, staging)))
    delta = incremental.newer_loads(stored_rows, recent)
    return replace_quotes(wh, table, select(delta), stored, version)


def build_structured(wh: Warehouse, staging: DataFrame) -> None:
    """Build the fact and the two dimensions from staging as stored by load period."""
    wh.publish_by_period(FACT, models.fact_quote(staging), gathered=True)
    wh.publish_by_period(APPLICATIONS, models.dim_applications(staging), gathered=True)
    wh.publish(CUSTOMERS, models.dim_customer(staging))


def build_reports(wh: Warehouse, *, versions: Mapping[str, int] | None = None) -> None:
    """Rebuild application_agg and customer_detail from the stored structured tables."""
    v = versions or {}
    apps = wh.read(APPLICATIONS, v.get(APPLICATIONS))
    fact = wh.read(FACT, v.get(FACT))
    cust = wh.read(CUSTOMERS, v.get(CUSTOMERS))
    wh.publish(APPLICATION_AGG, models.application_agg(apps, fact), v.get(f"{APPLICATION_AGG}+"))
    wh.publish(CUSTOMER_DETAIL, models.customer_detail(cust, apps, fact),
               v.get(f"{CUSTOMER_DETAIL}+"))


def run_checks(wh: Warehouse, checks: DataFrame, *, fail: bool = False,
               version: int | None = None) -> DataFrame:
    """Run every declared check on the stored models, write the report, then signal failures."""
    tables = {name: wh.read(table) for name, table in MODEL_TABLES.items() if wh.exists(table)}
    report = wh.publish(CHECK_REPORT, quality_report(tables, checks), version)
    enforce(report, fail=fail)
    return report


def full_build(wh: Warehouse, raw: DataFrame, checks: DataFrame | None = None, *,
               reports: bool = True) -> None:
    """Type the whole raw history and write the models (and the check report).

    With ``reports`` false only staging, the fact and the two dimensions are
    written - the state a daily refresh starts from, since it rebuilds the
    reports itself.
    """
    staging = wh.publish_by_period(STAGING, models.stg_loans(raw))
    wh.publish_by_period(QUARANTINE, quarantine_rows(raw))
    build_structured(wh, staging)
    if reports:
        build_reports(wh)
    if checks is not None:
        run_checks(wh, checks)


@dataclass
class RefreshRun:
    """State of one daily refresh: its pinned table versions and finished steps."""

    wh: Warehouse
    batch_id: str

    @property
    def folder(self) -> str:
        return f"{self.wh.root}/_runs/{self.batch_id}"

    def _fs(self, path: str):
        return self.wh._fs(path)

    def done(self, step: str) -> bool:
        fs, p = self._fs(f"{self.folder}/{step}.done")
        return fs.exists(p)

    def mark_done(self, step: str) -> None:
        fs, p = self._fs(f"{self.folder}/{step}.done")
        fs.create(p, True).close()

    def claim(self, tables: Iterable[str]) -> None:
        """Bind the run to its raw tables; the same run with other ones would lose their rows."""
        path, mine = f"{self.folder}/raw_tables.json", sorted(tables)
        fs, p = self._fs(path)
        if not fs.exists(p):
            self.wh._write_text(path, json.dumps(mine))
        elif (before := json.loads(self.wh._read_text(path))) != mine:
            raise ValueError(f"run {self.batch_id} loads {before}, not {mine}; run all feeds together, or name a later run")

    def finish(self) -> None:
        """Record the versions that the run wrote, all at once: the record appears by one rename."""
        written = {k.removesuffix("+"): v for k, v in self.plan().items() if k.endswith("+")}
        target = f"{self.wh.root}/_finished/{written[CUSTOMER_DETAIL]:06d}"
        fs, p = self._fs(target)
        if not fs.exists(p):
            self.wh._write_text(f"{self.folder}/finished/tables.json", json.dumps(written))
            fs.mkdirs(p.getParent())
            fs.rename(self._fs(f"{self.folder}/finished")[1], p)

    def plan(self) -> dict[str, int]:
        """Versions read and written by this run; recorded once, reused on restart."""
        fs, p = self._fs(f"{self.folder}/plan.json")
        if fs.exists(p):
            data = self.wh._read_text(f"{self.folder}/plan.json")
            return {k: int(v) for k, v in json.loads(data).items()}
        plan: dict[str, int] = {}
        for table in (STAGING, QUARANTINE, FACT, APPLICATIONS, CUSTOMERS, APPLICATION_AGG,
                      CUSTOMER_DETAIL, CHECK_REPORT):
            known = self.wh.versions(table)
            current = known[-1] if known else 0
            plan[table] = current
            plan[f"{table}+"] = current + 1
        self.wh._write_text(f"{self.folder}/plan.json", json.dumps(plan))
        return plan


def daily_refresh(wh: Warehouse, batch: DataFrame | Mapping[str, DataFrame], batch_id: str,
                  checks: DataFrame, *, stop_after: str | None = None, fail_on_checks: bool = False) -> DataFrame:
    """Append ``batch`` to raw and bring every table up to date; returns customer_detail.

    Several feeds are given as batches by the name of their raw table; the
    models then take all of them in at once.  In a new warehouse the first
    batch builds every table.  An empty batch changes no model.  Once every
    step is done, ``finished_tables`` shows the run's tables.

    ``stop_after`` ends the run after the named step (as an outage would);
    calling again with the same batch and batch id finishes it.
    """
    batches = batch if isinstance(batch, Mapping) else {RAW: batch}
    run = RefreshRun(wh, batch_id)
    run.claim(batches)
    v = run.plan()

    def read(table: str, after: bool = False) -> DataFrame:
        return wh.read(table, v[f"{table}+"] if after else v[table])

    def step(name: str, work) -> None:
        if not run.done(name):
            work()
            run.mark_done(name)
        if stop_after == name:
            raise RefreshStopped(name)

    def append_raw() -> None:
        for table, rows in batches.items():
            wh.write_raw_batch(table, rows, batch_id)

    def staging() -> None:
        raw_batch = reduce(DataFrame.unionByName, [wh.read_raw(table, [batch_id]) for table in batches])
        if v[STAGING]:
            update_staging(wh, raw_batch, v[STAGING], v[f"{STAGING}+"])
        else:
            wh.publish_by_period(STAGING, models.stg_loans(raw_batch), v[f"{STAGING}+"])
        add_to_quarantine(wh, raw_batch, v[QUARANTINE], v[f"{QUARANTINE}+"])

    def structured(table: str, select: Callable[[DataFrame], DataFrame]) -> None:
        if v[table]:
            update_from_staging(wh, table, select, v[f"{STAGING}+"], v[table], v[f"{table}+"])
        else:
            wh.publish_by_period(table, select(read(STAGING, True)), v[f"{table}+"], gathered=True)

    def fact() -> None:
        structured(FACT, models.fact_quote)

    def apps() -> None:
        structured(APPLICATIONS, models.dim_applications)

    def customers() -> None:
        staged = read(STAGING, True)
        wh.publish(CUSTOMERS, incremental.dim_customer_incremental(read(CUSTOMERS), staged)
                   if v[CUSTOMERS] else models.dim_customer(staged), v[f"{CUSTOMERS}+"])

    def app_agg() -> None:
        wh.publish(APPLICATION_AGG, models.application_agg(read(APPLICATIONS, True),
                                                           read(FACT, True)),
                   v[f"{APPLICATION_AGG}+"])

    def detail() -> None:
        wh.publish(CUSTOMER_DETAIL, models.customer_detail(
            read(CUSTOMERS, True), read(APPLICATIONS, True), read(FACT, True)),
            v[f"{CUSTOMER_DETAIL}+"])

    def checks_step() -> None:
        tables = {name: read(table, True) for name, table in MODEL_TABLES.items()}
        report = wh.publish(CHECK_REPORT, quality_report(tables, checks), v[f"{CHECK_REPORT}+"])
        enforce(report, fail=fail_on_checks)

    for name, work in zip(REFRESH_STEPS, (append_raw, staging, fact, apps, customers, app_agg,
                                          detail, checks_step)):
        step(name, work)
    run.finish()
    return read(CUSTOMER_DETAIL, True)


def finished_tables(wh: Warehouse) -> dict[str, int]:
    """The version of every table as the last finished run left it.

    Readers that take these versions never see tables of two runs mixed, also
    while a run is writing.  Empty before the first run has finished.
    """
    runs = sorted(name for name in wh._children(f"{wh.root}/_finished"))
    return json.loads(wh._read_text(f"{wh.root}/_finished/{runs[-1]}/tables.json")) if runs else {}


def run_feeds(spark: SparkSession, feeds: Sequence[Row], checks: DataFrame, load_time: datetime, *,
              root: str | None = None) -> list[Warehouse]:
    """One scheduled run of the configured feeds, from their files to checked reports; returns the warehouses.

    All enabled feeds of a warehouse enter its models together, so none is
    taken for a replay of another.  The load time names the run: calling
    again with the same one finishes a stopped run.  A feed without a table or a
    missing file fails the run before anything is written.  ``root`` mounts the
    configured paths under a prefix.
    """
    stores: dict[str, dict[str, DataFrame]] = {}
    for feed in sorted(feeds, key=lambda f: f["feed_name"]):
        if feed["enabled"] is False:
            continue
        if feed["schema_name"] is None or feed["table_name"] is None:
            raise ValueError(f"feed {feed['feed_name']} names no table")
        rows = stamp(read_quote_csv(spark, mounted(root, feed["file_path"])), load_time).select(*RAW_COLUMNS)
        batches = stores.setdefault(feed["database_path"], {})
        table = f"{feed['schema_name']}.{feed['table_name']}"
        batches[table] = batches[table].unionByName(rows) if table in batches else rows
    done = []
    for path, batches in stores.items():
        done.append(Warehouse(spark, mounted(root, path)))
        daily_refresh(done[-1], batches, batch_id_for(load_time), checks)
    return done


def checks_with_sizes(wh: Warehouse) -> DataFrame:
    """The last check report, with the number of rows of each checked model."""
    sizes = [wh.read(table).agg(F.count(F.lit(1)).alias("model_rows"))
             .select(F.lit(name).alias("model_name"), "model_rows")
             for name, table in MODEL_TABLES.items()]
    return wh.read(CHECK_REPORT).join(reduce(DataFrame.unionByName, sizes), "model_name", "left")


def backfill_late_quotes(wh: Warehouse, raw_tables: Sequence[str] = (RAW,)) -> DataFrame:
    """Put back the quotes that daily runs dropped as late; returns the corrected customer_detail.

    Staging becomes the current version of every quote of the raw history, so
    a late version never replaces a later one and a second call changes
    nothing.  Every other table is rebuilt from it.
    """
    raw = reduce(DataFrame.unionByName, [wh.read_raw(table) for table in raw_tables])
    staging = wh.publish_by_period(STAGING, models.current_quotes(models.stg_loans(raw)))
    build_structured(wh, staging)
    build_reports(wh)
    return wh.read(CUSTOMER_DETAIL)


def build_replayed(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Build every table as daily runs over the loads of ``raw``, in order, would leave it; returns staging."""
    typed = wh.publish("staging.typed_history", models.stg_loans(raw))
    wh.publish_by_period(QUARANTINE, quarantine_rows(raw))
    staging = wh.publish_by_period(STAGING, loads.replay_load_history(typed))
    build_structured(wh, staging)
    build_reports(wh)
    return staging


def withdraw_loads(wh: Warehouse, faulty: Column) -> DataFrame:
    """Leave every table as if the loads whose raw rows are ``faulty`` had never run; returns staging.

    Quote versions that a faulty load replaced come back, and so do rows that
    were late only because of its event times.  The raw rows go last: a
    withdrawal that stops before is done again in full by the next call, and
    one that has ended finds nothing more to do.
    """
    raw = wh.read_raw(RAW)
    if raw.where(faulty).isEmpty():
        return wh.read(STAGING)
    staging = build_replayed(wh, raw.where(~F.coalesce(faulty, F.lit(False))))
    wh.remove_raw(RAW, faulty)
    return staging


def purge_customers(wh: Warehouse, cutoff: datetime, root: str) -> Warehouse:
    """A warehouse under ``root`` without the customers whose last data arrived before ``cutoff``.

    Parquet files can't lose single rows, and older versions of a table would
    keep them.  So the remaining raw rows are written to a new place, every
    table is built from them, and nothing of a purged customer is left there.
    The old warehouse is to be deleted by its owner once readers have moved.
    Rows without a customer stay.
    """
    raw = wh.read_raw(RAW)
    recent = F.coalesce(F.col("load_timestamp") >= F.lit(cutoff), F.lit(True))
    expired = raw.groupBy("customer_ref").agg(F.max(recent).alias("recent")).where("NOT recent").select("customer_ref")
    purged = Warehouse(wh.spark, root)
    seed_warehouse(purged, raw.join(expired, "customer_ref", "left_anti").select(*raw.columns), reports=True)
    return purged


def seed_warehouse(wh: Warehouse, raw_history: DataFrame, batch_id: str = "history", *,
                   reports: bool = False) -> None:
    """Store an existing raw history as one raw load and build the tables over it."""
    wh.write_raw_batch(RAW, raw_history, batch_id)
    full_build(wh, wh.read_raw(RAW), reports=reports)


def with_batch_time(batch: DataFrame, load_time) -> DataFrame:
    """A raw batch stamped with one load time (an instant, stored as a zoned timestamp)."""
    return batch.withColumn("load_timestamp", F.lit(load_time).cast("timestamp"))
