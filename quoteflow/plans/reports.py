"""Reports over the current version of every quote.

Most reports read ``current_quotes`` (one row per quote_ref, its latest
staged version), so a corrected quote counts once, with its newest
values.  All of them are aggregations that Spark combines map-side before
the shuffle, so one very active customer does not concentrate its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.incremental import high_water_mark
from quoteflow.operators.ranking import earliest_present_value, top_per_key
from quoteflow.schema import CANCELLED, DISBURSED

EARLIEST = (("event_timestamp", "asc"), ("quote_ref", "asc"))

def _disbursed():
    return F.col("status") == DISBURSED


def orphan_previous_loans(current: DataFrame) -> DataFrame:
    """Previous-loan references that name no known loan, with quotes and customers naming them."""
    loans = current.where(F.col("loan_ref").isNotNull()).select(
        F.col("loan_ref").alias("previous_loan_ref"))
    naming = current.where(F.col("previous_loan_ref").isNotNull())
    return (naming.join(loans, "previous_loan_ref", "left_anti")
            .groupBy("previous_loan_ref")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count_distinct("customer_ref").alias("customers")))


def application_outcomes(current: DataFrame) -> DataFrame:
    """One row per application: who, when, how many quotes, its status trail, outcome and loan."""
    apps = current.where(F.col("application_ref").isNotNull())
    key = F.struct(F.col("event_timestamp").isNull().alias("n"),
                   F.col("event_timestamp").alias("t"), F.col("quote_ref").alias("q"))
    out = apps.groupBy("application_ref").agg(
        F.min(F.struct(key.alias("k"), F.col("customer_ref").alias("c"),
                       F.col("brand").alias("b"))).alias("first"),
        F.min("event_timestamp").alias("first_time"),
        F.max("event_timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("quotes"),
        F.array_sort(F.collect_list(F.when(F.col("status").isNotNull(), F.struct(
            key.alias("k"), F.col("status").alias("s"))))).alias("trail"),
        F.max(F.struct(key.alias("k"), F.col("status").alias("s"))).alias("last"),
        F.max("loan_ref").alias("loan_ref"),
    )
    return out.select(
        "application_ref", F.col("first.c").alias("customer_ref"),
        F.col("first.b").alias("brand"), "first_time", "last_time", "quotes",
        F.transform("trail", lambda e: e["s"]).alias("statuses"),
        F.col("last.s").alias("final_status"), "loan_ref")


def disbursed_loan_register(current: DataFrame) -> DataFrame:
    """One row per loan: terms from its earliest row, disbursal time, cancellation, time to disbursal."""
    loans = current.where(F.col("loan_ref").isNotNull())
    terms = ["customer_ref", "application_ref", "brand", "loan_type", "loan_value", "loan_term"]
    key = F.struct(F.col("event_timestamp").isNull().alias("n"),
                   F.col("event_timestamp").alias("t"), F.col("quote_ref").alias("q"))
    per_loan = loans.groupBy("loan_ref").agg(
        F.min(F.struct(key.alias("k"), *[F.col(c) for c in terms])).alias("first"),
        F.min(F.when(_disbursed(), F.col("event_timestamp"))).alias("disbursed_at"),
        F.coalesce(F.max(F.col("status") == CANCELLED), F.lit(False)).alias("cancelled"),
    ).select("loan_ref", *[F.col(f"first.{c}").alias(c) for c in terms],
             "disbursed_at", "cancelled")
    started = (current.where(F.col("application_ref").isNotNull())
               .groupBy("application_ref").agg(F.min("event_timestamp").alias("_started")))
    out = per_loan.join(started, "application_ref", "left")
    return out.select(
        "loan_ref", *terms, "disbursed_at", "cancelled",
        F.timestamp_diff("MINUTE", F.col("_started"), F.col("disbursed_at"))
        .cast("bigint").alias("minutes_to_disbursal"))


def customer_brand_summary(current: DataFrame) -> DataFrame:
    """Per customer and brand present: quotes, applications, disbursed loans, first application and loan."""
    rows = current.where(F.col("customer_ref").isNotNull() & F.col("brand").isNotNull())
    return rows.groupBy("customer_ref", "brand").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("application_ref").alias("applications"),
        F.count_distinct(F.when(_disbursed(), F.col("loan_ref"))).alias("disbursed_loans"),
        earliest_present_value("application_ref", EARLIEST, "first_application_ref"),
        earliest_present_value("loan_ref", EARLIEST, "first_loan_ref"),
    )


def _disbursed_loans(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: distinct disbursed loans and the sum of each loan's least loan_value."""
    per_loan = (rows.where(_disbursed() & F.col("loan_ref").isNotNull())
                .groupBy(*keys, "loan_ref").agg(F.min("loan_value").alias("_v")))
    return per_loan.groupBy(*keys).agg(F.count(F.lit(1)).alias("disbursed_loans"),
                                       F.sum("_v").cast("bigint").alias("disbursed_value"))


def monthly_brand_kpis(current: DataFrame) -> DataFrame:
    """Monthly funnel per brand: quotes, applications, disbursed loans and amount."""
    rows = (current.where(F.col("event_timestamp").isNotNull() & F.col("brand").isNotNull())
            .withColumn("month", F.trunc(F.to_date("event_timestamp"), "month")))
    funnel = rows.groupBy("month", "brand").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("application_ref").alias("applications"))
    out = funnel.join(_disbursed_loans(rows, ["month", "brand"]), ["month", "brand"], "left")
    return out.select("month", "brand", "quotes", "applications",
                      F.coalesce("disbursed_loans", F.lit(0)).cast("bigint").alias("disbursed_loans"),
                      "disbursed_value")


#: The current version of a quote, with every tie that bears on the monthly figures decided.
REPORTED_VERSION = tuple((c, "desc") for c in ("event_timestamp", "load_timestamp", "status", "loan_ref",
                                               "application_ref"))
KPIS = ("quotes", "applications", "disbursed_loans", "disbursed_value")


def first_reports(staging: DataFrame, loaded: DataFrame) -> DataFrame:
    """``month, reported_at``: the first load after the end of each month in which something happened.

    ``loaded`` holds the load times of the raw rows.  The window runs over one
    row per calendar month.  Months that no load has followed yet are left out.
    """
    def month(column: str) -> Column:
        return F.trunc(F.to_date(column), "month").alias("month")

    happened = staging.where("event_timestamp IS NOT NULL").select(
        month("event_timestamp"), F.lit(True).alias("happened"), F.lit(None).cast("timestamp").alias("load_timestamp"))
    calendar = happened.unionByName(loaded.select(month("load_timestamp"), F.lit(False).alias("happened"),
                                                  "load_timestamp"))
    later = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    return (calendar.groupBy("month").agg(F.max("happened").alias("happened"), F.min("load_timestamp").alias("first"))
            .withColumn("reported_at", F.min("first").over(later))
            .where("happened AND reported_at IS NOT NULL").select("month", "reported_at"))


def restated_monthly_kpis(staging: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per month and brand: the figures of its first report, and those of all that is known now.

    A quote counts in a month's first report if its latest version loaded by
    then lies in that month.  So each quote is reduced to one row per month of
    its versions, and dropped where a version of a later month had arrived;
    no row is repeated for the reports it could appear in.
    """
    reports = first_reports(staging, loaded)
    versions = (staging.where("event_timestamp IS NOT NULL")
                .withColumn("month", F.trunc(F.to_date("event_timestamp"), "month")))
    arrived = versions.groupBy("quote_ref", "month").agg(F.min("load_timestamp").alias("arrived"))
    later = Window.partitionBy("quote_ref").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    overtaken = arrived.select("quote_ref", "month", F.min("arrived").over(later).alias("overtaken"))
    until = F.col("reported_at").cast("timestamp_ntz")
    in_time = versions.join(reports, "month").where(F.col("load_timestamp") <= until)
    payload = ["brand", "loan_value", "reported_at", *[c for c, _ in REPORTED_VERSION]]
    first = (top_per_key(in_time, ["quote_ref", "month"], REPORTED_VERSION, payload)
             .join(overtaken, ["quote_ref", "month"])
             .where(F.col("overtaken").isNull() | (F.col("overtaken") > until)))
    now = top_per_key(staging, ["quote_ref"], REPORTED_VERSION,
                      ["brand", "loan_value", *[c for c, _ in REPORTED_VERSION]])
    sides = [monthly_brand_kpis(rows).select("month", "brand", *[F.col(k).alias(f"{side}_{k}") for k in KPIS])
             for side, rows in (("first", first), ("now", now))]
    return sides[0].join(sides[1], ["month", "brand"], "full").join(reports, "month").select(
        "month", "brand", "reported_at",
        *[F.coalesce(f"{side}_{k}", F.lit(0)).cast("bigint").alias(f"{side}_{k}") for k in KPIS for side in ("first", "now")])


def customer_lifetime_summary(current: DataFrame) -> DataFrame:
    """Per customer: first and last quote, quotes, applications, disbursed loans and amount."""
    life = current.groupBy("customer_ref").agg(
        F.min("event_timestamp").alias("first_quote_at"),
        F.max("event_timestamp").alias("last_quote_at"),
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("application_ref").alias("applications"))
    money = _disbursed_loans(current, ["customer_ref"])
    out = life.join(money, life["customer_ref"].eqNullSafe(money["customer_ref"]), "left")
    return out.select(life["customer_ref"], "first_quote_at", "last_quote_at", "quotes",
                      "applications",
                      F.coalesce("disbursed_loans", F.lit(0)).cast("bigint").alias("disbursed_loans"),
                      "disbursed_value")


def daily_quote_volume(current: DataFrame) -> DataFrame:
    """Daily count of current quotes by brand and status."""
    return (current.where(F.col("event_timestamp").isNotNull())
            .groupBy(F.to_date("event_timestamp").alias("day"), "brand", "status")
            .agg(F.count(F.lit(1)).alias("quotes")))


CHECKS = ("income", "mortgage", "bills")


def check_pass_rates(current: DataFrame) -> DataFrame:
    """Runs, passes and pass rate of each affordability check per brand."""
    per_brand = current.groupBy("brand").agg(*[
        agg for c in CHECKS for agg in (
            F.count(f"{c}_check").alias(f"{c}_runs"),
            F.count_if(F.col(f"{c}_check")).alias(f"{c}_passes"))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(f"{c}_runs").alias("runs"),
                 F.col(f"{c}_passes").alias("passes")) for c in CHECKS]))
    out = per_brand.select("brand", rows.alias("r")).select("brand", "r.*")
    return out.select("brand", "check", F.col("runs").cast("bigint"),
                      F.col("passes").cast("bigint"),
                      F.when(F.col("runs") > 0, F.col("passes") / F.col("runs"))
                      .cast("double").alias("pass_rate"))


def reused_application_refs(current: DataFrame) -> DataFrame:
    """Application refs shared across customers, brands, loan types or several loans."""
    counts = (current.where(F.col("application_ref").isNotNull()).groupBy("application_ref")
              .agg(*[F.count_distinct(c).alias(n) for c, n in (
                  ("customer_ref", "customers"), ("brand", "brands"),
                  ("loan_type", "loan_types"), ("loan_ref", "loans"))]))
    return counts.where((F.col("customers") > 1) | (F.col("brands") > 1)
                        | (F.col("loan_types") > 1) | (F.col("loans") > 1))


def multi_disbursed_loans(staging: DataFrame) -> DataFrame:
    """Loans recorded as disbursed on more than one staged row."""
    return (staging.where(_disbursed() & F.col("loan_ref").isNotNull())
            .groupBy("loan_ref")
            .agg(F.count(F.lit(1)).alias("disbursed_rows"),
                 F.count_distinct("quote_ref").alias("quotes"),
                 F.count_distinct("customer_ref").alias("customers"))
            .where(F.col("disbursed_rows") > 1))


def status_transitions(current: DataFrame) -> DataFrame:
    """How applications move between statuses, per brand of the later row.

    The ordered pass over each application's quotes is a range-partitioned
    scan, so even an application reference shared by very many quotes is
    split over several tasks.
    """
    from quoteflow.operators.sequence import sequence_within_key

    rows = (current.where(F.col("application_ref").isNotNull() & F.col("status").isNotNull())
            .select("application_ref", "brand", "status", "quote_ref",
                    F.col("event_timestamp").isNull().alias("_late"), "event_timestamp"))
    scanned = sequence_within_key(rows, "application_ref",
                                  ["_late", "event_timestamp", "quote_ref"], ["status"])
    moves = scanned.where(~F.col("_first")).select(
        "application_ref", "brand", F.col("_prev_status").alias("from_status"),
        F.col("status").alias("to_status"))
    return (moves.groupBy("brand", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("application_ref").alias("applications")))


PROFILE = ("income", "mortgage", "bills", "postcode", "phone_number")


def customer_attribute_history(current: DataFrame) -> DataFrame:
    """Versioned history (type 2) of each customer's finances and contact details.

    A version starts at a customer's first timed quote and wherever the five
    values differ from the previous quote's, NULL equal to NULL.  The ordered
    pass over each customer's quotes is a range-partitioned scan, so the
    customer holding a large share of all quotes is split over many tasks.
    """
    from quoteflow.operators.sequence import sequence_within_key

    rows = current.where(F.col("event_timestamp").isNotNull()).select(
        "customer_ref", *PROFILE, "event_timestamp", "quote_ref")
    scanned = sequence_within_key(rows, "customer_ref", ["event_timestamp", "quote_ref"],
                                  list(PROFILE))
    same = None
    for c in PROFILE:
        eq = F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        same = eq if same is None else same & eq
    starts = scanned.where(F.col("_first") | ~same).select(
        "customer_ref", *PROFILE, "event_timestamp", "quote_ref")
    versions = sequence_within_key(starts, "customer_ref", ["event_timestamp", "quote_ref"],
                                   ["event_timestamp"])
    return versions.select(
        "customer_ref", F.col("_seq").cast("int").alias("version"), *PROFILE,
        F.col("event_timestamp").alias("valid_from"),
        F.col("_next_event_timestamp").alias("valid_to"),
        F.col("_last").alias("is_current"))


def loan_chain_origin(current: DataFrame) -> DataFrame:
    """Each loan's top-up chain followed back to the loan that started it, with its depth.

    A loan points at the smallest previous loan named on its rows; the walk
    stops at a loan with no previous loan, at a reference that is not a
    loan (``origin_known`` false, counted as one step) or on returning to a
    loan already visited (``origin_known`` false).
    """
    from quoteflow.operators.chains import chain_origins

    edges = (current.where(F.col("loan_ref").isNotNull()).groupBy("loan_ref")
             .agg(F.min("previous_loan_ref").alias("next"))
             .select(F.col("loan_ref").alias("node"), "next"))
    out = chain_origins(edges)
    return out.select(F.col("node").alias("loan_ref"), F.col("origin").alias("origin_loan_ref"),
                      "depth", F.col("known").alias("origin_known"))


def application_agg_series_origin(report: DataFrame, origins: DataFrame) -> DataFrame:
    """The application report with the true first loan of each top-up chain."""
    o = origins.select(F.col("loan_ref").alias("_prev"), F.col("origin_loan_ref").alias("_origin"))
    joined = report.join(o, report["previous_loan_ref"] == o["_prev"], "left")
    return joined.select(*report.columns, F.when(
        F.col("previous_loan_ref").isNotNull(),
        F.coalesce(F.col("_origin"), F.col("previous_loan_ref"))).alias("series_origin_ref"))


def top_up_chain_summary(origins: DataFrame, register: DataFrame) -> DataFrame:
    """Per loan that starts a top-up chain: how many top-ups lead back to it, how deep the
    chain goes, how many were disbursed and their total value.

    ``origins`` is the output of ``loan_chain_origin`` and ``register`` that of
    ``disbursed_loan_register``; only chains that end at a known loan count.
    """
    tops = origins.where(F.col("origin_known") & (F.col("depth") >= 1))
    terms = register.select("loan_ref", "loan_value", "disbursed_at")
    joined = tops.join(terms, "loan_ref", "left")
    return joined.groupBy("origin_loan_ref").agg(
        F.count(F.lit(1)).alias("top_ups"),
        F.count("disbursed_at").alias("disbursed_top_ups"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum("loan_value").cast("bigint").alias("topup_value"))


def application_stage_times(current: DataFrame) -> DataFrame:
    """How long applications take between consecutive statuses, per brand.

    Consecutive rows of an application (earliest first, as in
    ``status_transitions``) whose times are both known give one timed step
    from the first row's status to the second's, in whole minutes.  Per
    (brand of the later row, from_status, to_status): the number of timed
    steps, the lower median and the greatest number of minutes.
    """
    from quoteflow.operators.sequence import lower_median_by_group, sequence_within_key

    rows = (current.where(F.col("application_ref").isNotNull() & F.col("status").isNotNull())
            .select("application_ref", "brand", "status", "quote_ref",
                    F.col("event_timestamp").isNull().alias("_late"), "event_timestamp"))
    scanned = sequence_within_key(rows, "application_ref",
                                  ["_late", "event_timestamp", "quote_ref"],
                                  ["status", "event_timestamp"])
    steps = scanned.where(~F.col("_first") & F.col("event_timestamp").isNotNull()
                          & F.col("_prev_event_timestamp").isNotNull()).select(
        "brand", F.col("_prev_status").alias("from_status"), F.col("status").alias("to_status"),
        F.timestamp_diff("MINUTE", F.col("_prev_event_timestamp"), F.col("event_timestamp"))
        .alias("minutes"))
    keys = ["brand", "from_status", "to_status"]
    counts = steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("timed_steps"),
                                      F.max("minutes").alias("max_minutes"))
    median = lower_median_by_group(steps, keys, "minutes", "median_minutes")
    cond = None
    for k in keys:
        c = counts[k].eqNullSafe(median[k])
        cond = c if cond is None else cond & c
    out = counts.join(median, cond)
    return out.select(*[counts[k] for k in keys], "timed_steps",
                      F.col("median_minutes").cast("bigint"), F.col("max_minutes").cast("bigint"))


def _over_months(changes: DataFrame, last: Column, flows: list[str]) -> DataFrame:
    """Sums of the ``flows`` per brand in every month from the brand's first change to that of ``last``.

    ``changes`` has ``month`` (a month's first day), ``brand`` and the flows;
    changes after the last month are left out.
    """
    sums = changes.groupBy(F.col("month").alias("_month"), F.col("brand").alias("_brand")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in flows])
    months = (sums.groupBy(F.col("_brand").alias("brand")).agg(F.min("_month").alias("first"))
              .withColumn("last", F.trunc(F.to_date(last), "month"))
              .select("brand", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return months.join(sums, (F.col("month") == F.col("_month")) & F.col("brand").eqNullSafe(F.col("_brand")),
                       "left").select("month", "brand", *[F.coalesce(c, F.lit(0)).alias(c) for c in flows])


def _so_far(flow: Column) -> Column:
    """The flow's running total over a brand's months; one row a month, so the calendar bounds the window."""
    return F.sum(flow).over(Window.partitionBy("brand").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))


#: No loan term reaches further than this many months.
LONGEST_TERM = 12_000


def loan_book_by_month(current: DataFrame) -> DataFrame:
    """Per brand and month: loans opened and matured, loans live at its end, and their amount.

    A loan that was disbursed and not cancelled is live from the month of its
    disbursal for ``loan_term`` months and matures in the next one.  Every
    month up to the newest quote is listed.
    """
    loans = disbursed_loan_register(current).where(
        F.col("disbursed_at").isNotNull() & ~F.col("cancelled") & (F.col("loan_term") >= 1))
    start = F.trunc(F.to_date("disbursed_at"), "month")
    end = F.add_months(start, F.least("loan_term", F.lit(LONGEST_TERM)))
    value = F.coalesce(F.col("loan_value").cast("bigint"), F.lit(0))
    changes = loans.select("brand", F.explode(F.array(
        F.struct(start.alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("matured"), value.alias("lent")),
        F.struct(end.alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("matured"), (-value).alias("lent"))
    )).alias("c")).select("brand", "c.*")
    book = _over_months(changes, high_water_mark(current, "event_timestamp"), ["opened", "matured", "lent"])
    return book.select("month", "brand", "opened", "matured",
                       _so_far(F.col("opened") - F.col("matured")).alias("live_loans"),
                       _so_far(F.col("lent")).alias("live_value"))


def customer_churn_by_brand(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Per brand and month: customers with a disbursed loan so far, and how many of them have left.

    A customer has left a brand once the last thing heard was a disbursal and
    ``horizon`` months have passed since; any later quote of that brand brings
    the customer back from its month on.  Each customer's rows are first
    reduced to one row a month, which is all that the window over a
    customer's months reads.
    """
    rows = current.where(F.col("customer_ref").isNotNull() & F.col("brand").isNotNull()
                         & F.col("event_timestamp").isNotNull())
    lent = F.coalesce(_disbursed() & F.col("loan_ref").isNotNull(), F.lit(False))
    monthly = rows.groupBy("customer_ref", "brand", F.trunc(F.to_date("event_timestamp"), "month").alias("month")) \
        .agg(F.max(lent).alias("lent"), F.max(F.struct("event_timestamp", lent.alias("lent")))["lent"].alias("ends_lent"))
    months = Window.partitionBy("customer_ref", "brand")
    gone = F.add_months("month", horizon)
    back = F.col("back")
    leaves = F.col("ends_lent") & (back.isNull() | (back > gone))

    def change(when: Column, month: Column, borrowers: int, churned: int) -> Column:
        return F.when(when, F.struct(month.alias("month"), F.lit(borrowers).alias("borrowers"),
                                     F.lit(churned).alias("churned")))

    changes = monthly.withColumn("back", F.lead("month").over(months.orderBy("month"))) \
        .withColumn("first", F.min(F.when(F.col("lent"), F.col("month"))).over(months)) \
        .select("brand", F.explode(F.array_compact(F.array(
            change(F.col("month") == F.col("first"), F.col("month"), 1, 0),
            change(leaves, gone, 0, 1),
            change(leaves & back.isNotNull(), back, 0, -1)))).alias("c")).select("brand", "c.*")
    flows = _over_months(changes, high_water_mark(rows, "event_timestamp"), ["borrowers", "churned"])
    return flows.select("month", "brand", _so_far(F.col("borrowers")).alias("borrowers"),
                        _so_far(F.col("churned")).alias("churned_customers"))


def customer_peak_exposure(staging: DataFrame) -> DataFrame:
    """Per customer: the most ever on loan at one time over all brands, and when that was first reached.

    A loan that was disbursed and not cancelled is live until the same time of
    day ``loan_term`` months later.  Loans are summed as changes over time.  A
    customer's changes are first added up per moment, then scanned within each
    day and over the days, so that no task reads all changes of one customer.
    """
    terms = ["customer_ref", "brand", "loan_type", "loan_value", "loan_term"]
    current = top_per_key(staging, ["quote_ref"], REPORTED_VERSION, [*terms, *[c for c, _ in REPORTED_VERSION]])
    months = F.least("loan_term", F.lit(LONGEST_TERM))
    loans = disbursed_loan_register(current).where(
        F.col("customer_ref").isNotNull() & F.col("disbursed_at").isNotNull() & ~F.col("cancelled")
        & (F.col("loan_term") >= 1)).select(
        "customer_ref", "brand", F.coalesce(F.col("loan_value").cast("bigint"), F.lit(0)).alias("lent"),
        F.col("disbursed_at").alias("start"),
        (F.col("disbursed_at") + F.make_ym_interval(F.lit(0), months)).alias("end"))
    changes = loans.select("customer_ref", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("live"), F.col("lent")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("live"), (-F.col("lent")).alias("lent")))).alias("c")) \
        .groupBy("customer_ref", F.to_date("c.at").alias("day"), F.col("c.at").alias("at")) \
        .agg(F.sum("c.live").alias("live"), F.sum("c.lent").alias("lent"))
    days = Window.partitionBy("customer_ref").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = changes.groupBy("customer_ref", "day").agg(F.sum("live").alias("live"), F.sum("lent").alias("lent")) \
        .select("customer_ref", "day", *[F.coalesce(F.sum(c).over(days), F.lit(0)).alias(f"{c}_before")
                                         for c in ("live", "lent")])
    within = Window.partitionBy("customer_ref", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("customer_ref", "day", "at", *[F.sum(c).over(within).alias(c) for c in ("live", "lent")]) \
        .join(before, ["customer_ref", "day"]) \
        .select("customer_ref", "at", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("live", "lent")])
    peaks = totals.where("live > 0").groupBy("customer_ref") \
        .agg(F.min(F.struct((-F.col("lent")).alias("owed"), "at")).alias("peak")) \
        .select("customer_ref", (-F.col("peak.owed")).alias("peak_value"), F.col("peak.at").alias("peak_at"))
    return loans.join(peaks, "customer_ref").where("start <= peak_at AND peak_at < end") \
        .groupBy("customer_ref", "peak_value", "peak_at") \
        .agg(F.count("*").alias("peak_loans"), F.count_distinct("brand").alias("peak_brands"))
