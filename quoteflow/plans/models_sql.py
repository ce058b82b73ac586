"""Expected-result SQL for the staging table and the models, written for DuckDB.

Each constant is a complete query over the source tables registered as
views under their own names (``quote_feed``, ``quote_batch``, ...).  They
state what the Spark plans compute in a different shape - window
functions and one left join per report column instead of struct
aggregates and a pivot - and the tests compare the two.
"""

# Typed staging rows of the raw feed: sentinel texts to NULL, strict
# numbers, booleans and day-first times; rows with a value that does not
# convert are left out.
STAGED_QUOTES_CTE = """
raw_typed AS (
  SELECT
    quote_ref, customer_ref,
    nullif(application_ref, 'Null') AS application_ref,
    nullif(loan_ref, 'Null') AS loan_ref,
    loan_type,
    nullif(previous_loan_ref, 'Null') AS previous_loan_ref,
    income AS t_income, mortgage AS t_mortgage, bills AS t_bills,
    postcode, phone_number, brand,
    loan_value AS t_loan_value, loan_term AS t_loan_term,
    nullif(income_check_id, 'Null') AS t_income_check_id,
    nullif(income_check, 'Null') AS t_income_check,
    nullif(mortgage_check_id, 'Null') AS t_mortgage_check_id,
    nullif(mortgage_check, 'Null') AS t_mortgage_check,
    nullif(bills_check_id, 'Null') AS t_bills_check_id,
    nullif(bills_check, 'Null') AS t_bills_check,
    status, quote_time AS t_time, load_timestamp
  FROM {source}
  WHERE quote_ref IS NOT NULL
),
converted AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_income, '-?[0-9]+') THEN TRY_CAST(t_income AS INTEGER) END AS income,
    CASE WHEN regexp_full_match(t_mortgage, '-?[0-9]+') THEN TRY_CAST(t_mortgage AS INTEGER) END AS mortgage,
    CASE WHEN regexp_full_match(t_bills, '-?[0-9]+') THEN TRY_CAST(t_bills AS INTEGER) END AS bills,
    CASE WHEN regexp_full_match(t_loan_value, '-?[0-9]+') THEN TRY_CAST(t_loan_value AS INTEGER) END AS loan_value,
    CASE WHEN regexp_full_match(t_loan_term, '-?[0-9]+') THEN TRY_CAST(t_loan_term AS INTEGER) END AS loan_term,
    CASE WHEN regexp_full_match(t_income_check_id, '-?[0-9]+') THEN TRY_CAST(t_income_check_id AS INTEGER) END AS income_check_id,
    CASE WHEN regexp_full_match(t_mortgage_check_id, '-?[0-9]+') THEN TRY_CAST(t_mortgage_check_id AS INTEGER) END AS mortgage_check_id,
    CASE WHEN regexp_full_match(t_bills_check_id, '-?[0-9]+') THEN TRY_CAST(t_bills_check_id AS INTEGER) END AS bills_check_id,
    CASE t_income_check WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS income_check,
    CASE t_mortgage_check WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS mortgage_check,
    CASE t_bills_check WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS bills_check,
    CASE WHEN regexp_full_match(t_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
      THEN try(make_timestamp(
        CAST(regexp_extract(t_time, '^[0-9]+/[0-9]+/([0-9]+)', 1) AS BIGINT),
        CAST(regexp_extract(t_time, '^[0-9]+/([0-9]+)/', 1) AS BIGINT),
        CAST(regexp_extract(t_time, '^([0-9]+)/', 1) AS BIGINT),
        CAST(regexp_extract(t_time, ' ([0-9]+):', 1) AS BIGINT),
        CAST(regexp_extract(t_time, ':([0-9]+)$', 1) AS BIGINT), 0)) END AS event_timestamp
  FROM raw_typed
),
stg AS (
  SELECT quote_ref, customer_ref, application_ref, loan_ref, loan_type, previous_loan_ref,
    income, mortgage, bills, postcode, phone_number, brand, loan_value, loan_term,
    income_check_id, income_check, mortgage_check_id, mortgage_check,
    bills_check_id, bills_check, status, event_timestamp,
    timezone('UTC', load_timestamp) AS load_timestamp
  FROM converted
  WHERE NOT (
    (t_income IS NOT NULL AND income IS NULL) OR (t_mortgage IS NOT NULL AND mortgage IS NULL)
    OR (t_bills IS NOT NULL AND bills IS NULL) OR (t_loan_value IS NOT NULL AND loan_value IS NULL)
    OR (t_loan_term IS NOT NULL AND loan_term IS NULL)
    OR (t_income_check_id IS NOT NULL AND income_check_id IS NULL)
    OR (t_mortgage_check_id IS NOT NULL AND mortgage_check_id IS NULL)
    OR (t_bills_check_id IS NOT NULL AND bills_check_id IS NULL)
    OR (t_income_check IS NOT NULL AND income_check IS NULL)
    OR (t_mortgage_check IS NOT NULL AND mortgage_check IS NULL)
    OR (t_bills_check IS NOT NULL AND bills_check IS NULL)
    OR (t_time IS NOT NULL AND event_timestamp IS NULL))
)"""


def staged(source: str = "quote_feed", prefix: str = "") -> str:
    """The staging CTEs over one raw source relation, named ``<prefix>stg``."""
    out = STAGED_QUOTES_CTE.replace("{source}", source)
    for name in ("raw_typed", "converted", "stg"):
        out = out.replace(f"{name} AS (", f"{prefix}{name} AS (").replace(
            f"FROM {name}\n", f"FROM {prefix}{name}\n")
    return out


STG_LOANS_SQL = "WITH " + staged() + "\nSELECT * FROM stg"

FACT_QUOTE_SQL = "WITH " + staged() + """
SELECT quote_ref, customer_ref, loan_type, brand, loan_value, loan_term,
       event_timestamp, load_timestamp FROM stg"""

DIM_APPLICATIONS_SQL = "WITH " + staged() + """
SELECT quote_ref, application_ref, loan_ref, previous_loan_ref, income_check_id, income_check,
       mortgage_check_id, mortgage_check, bills_check_id, bills_check, status,
       event_timestamp, load_timestamp
FROM stg WHERE application_ref IS NOT NULL"""

# Latest row per customer: later time, NULL time last, then greater quote_ref,
# then later load.  Remaining ties are broken on every other column so the
# answer is unique.
DIM_CUSTOMER_SQL = "WITH " + staged() + """
SELECT customer_ref, income, mortgage, bills, postcode, phone_number,
       event_timestamp, load_timestamp
FROM stg
QUALIFY row_number() OVER (PARTITION BY customer_ref ORDER BY
  event_timestamp DESC NULLS LAST, quote_ref DESC, load_timestamp DESC,
  income DESC NULLS LAST, mortgage DESC NULLS LAST, bills DESC NULLS LAST,
  postcode DESC NULLS LAST, phone_number DESC NULLS LAST) = 1"""

CURRENT_QUOTES_SQL = "WITH " + staged() + """
SELECT * FROM stg
QUALIFY row_number() OVER (PARTITION BY quote_ref ORDER BY
  event_timestamp DESC NULLS LAST, load_timestamp DESC,
  customer_ref DESC NULLS LAST, application_ref DESC NULLS LAST, loan_ref DESC NULLS LAST,
  loan_type DESC NULLS LAST, previous_loan_ref DESC NULLS LAST, income DESC NULLS LAST,
  mortgage DESC NULLS LAST, bills DESC NULLS LAST, postcode DESC NULLS LAST,
  phone_number DESC NULLS LAST, brand DESC NULLS LAST, loan_value DESC NULLS LAST,
  loan_term DESC NULLS LAST, income_check_id DESC NULLS LAST, income_check DESC NULLS LAST,
  mortgage_check_id DESC NULLS LAST, mortgage_check DESC NULLS LAST,
  bills_check_id DESC NULLS LAST, bills_check DESC NULLS LAST, status DESC NULLS LAST) = 1"""

CUSTOMER_AS_OF_SQL = "WITH " + staged() + """
SELECT customer_ref, income, mortgage, bills, postcode, phone_number,
       event_timestamp, load_timestamp
FROM stg
WHERE load_timestamp <= TIMESTAMP '2024-06-30 23:59:59'
QUALIFY row_number() OVER (PARTITION BY customer_ref ORDER BY
  event_timestamp DESC NULLS LAST, quote_ref DESC, load_timestamp DESC,
  income DESC NULLS LAST, mortgage DESC NULLS LAST, bills DESC NULLS LAST,
  postcode DESC NULLS LAST, phone_number DESC NULLS LAST) = 1"""

# One aggregate keeps each (application, loan)'s latest row as a struct; a
# second finds the previous loan that each application began with.
APPLICATION_AGG_SQL = "WITH " + staged() + """,
ends AS (
  SELECT first(stg ORDER BY event_timestamp DESC NULLS LAST, quote_ref DESC, load_timestamp DESC,
    previous_loan_ref DESC NULLS LAST, status DESC NULLS LAST,
    income_check_id DESC NULLS LAST, income_check DESC NULLS LAST,
    mortgage_check_id DESC NULLS LAST, mortgage_check DESC NULLS LAST,
    bills_check_id DESC NULLS LAST, bills_check DESC NULLS LAST) AS r
  FROM stg WHERE application_ref IS NOT NULL GROUP BY application_ref, loan_ref
),
begun AS (
  SELECT r.application_ref AS app,
    first(r.previous_loan_ref ORDER BY r.event_timestamp NULLS LAST, r.quote_ref) AS origin
  FROM ends GROUP BY 1
)
SELECT r.quote_ref, r.application_ref, stg.customer_ref, stg.brand, stg.loan_type, r.status,
  r.previous_loan_ref, origin AS first_loan_ref_in_series,
  r.income_check_id, r.income_check, r.mortgage_check_id, r.mortgage_check,
  r.bills_check_id, r.bills_check, r.event_timestamp
FROM ends JOIN begun ON app = r.application_ref JOIN stg ON stg.quote_ref = r.quote_ref"""


def _brand_metrics(brand: str) -> dict[str, str]:
    """A filtered aggregate per report column of one brand."""
    name, mine = brand.lower(), f"brand = '{brand}'"
    earliest = "ORDER BY event_timestamp NULLS LAST, quote_ref"
    return {
        f"{name}_total_{kind.lower()}_loans": "nullif(count(*) FILTER (loan_ref IS NOT NULL AND "
        f"status = 'Disbursed' AND loan_type = '{kind}' AND {mine}), 0)"
        for kind in ("New", "TopUp", "Repeat")
    } | {
        f"{name}_first_application_ref":
            f"first(application_ref {earliest}, application_ref) FILTER ({mine})",
        f"{name}_first_loan_ref":
            f"first(loan_ref {earliest}, loan_ref) FILTER (loan_ref IS NOT NULL AND {mine})",
        f"{name}_total_applications": f"nullif(count(DISTINCT application_ref) FILTER ({mine}), 0)",
    }


def customer_detail_body(cust: str, apps: str, quotes: str) -> str:
    """The customer report over the named customer, application and quote relations."""
    metrics = _brand_metrics("Fernway") | _brand_metrics("Tallow")
    columns = sorted(metrics, key=lambda c: c.endswith("_total_applications"))
    return f"""
metrics AS (
  SELECT customer_ref, {", ".join(f"{metrics[c]} AS {c}" for c in columns)}
  FROM (SELECT q.customer_ref, q.brand, q.loan_type, a.application_ref, a.loan_ref, a.status,
          a.event_timestamp, a.quote_ref
        FROM {quotes} q JOIN {apps} a USING (quote_ref) WHERE a.application_ref IS NOT NULL)
  GROUP BY customer_ref
)
SELECT c.customer_ref, income, mortgage, bills, postcode, phone_number, {", ".join(columns)}
FROM {cust} c LEFT JOIN metrics m ON m.customer_ref = c.customer_ref"""


CUSTOMER_DETAIL_SQL = "WITH " + staged() + """,
cust AS (
  SELECT * FROM stg
  QUALIFY row_number() OVER (PARTITION BY customer_ref ORDER BY
    event_timestamp DESC NULLS LAST, quote_ref DESC, load_timestamp DESC,
    income DESC NULLS LAST, mortgage DESC NULLS LAST, bills DESC NULLS LAST,
    postcode DESC NULLS LAST, phone_number DESC NULLS LAST) = 1
),""" + customer_detail_body("cust", "stg", "stg")

CHECK_UNIQUE_SQL = "WITH " + staged() + """
SELECT quote_ref AS value, count(*) AS rows FROM stg
WHERE quote_ref IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "WITH " + staged() + "\nSELECT * FROM stg WHERE event_timestamp IS NULL"

# Staging after one batch: batch rows strictly past the stored event-time
# mark replace every stored row of their quote.
_STAGING_AFTER_BATCH = "WITH " + staged() + ",\n" + staged("quote_batch", "b_") + """,
mark AS (SELECT max(event_timestamp) AS m FROM stg),
delta AS (
  SELECT b.* FROM b_stg b, mark
  WHERE mark.m IS NULL OR b.event_timestamp > mark.m
),
s2 AS (
  SELECT * FROM stg WHERE quote_ref NOT IN (SELECT quote_ref FROM delta)
  UNION ALL SELECT * FROM delta
)"""

STG_LOANS_INCREMENTAL_SQL = _STAGING_AFTER_BATCH + "\nSELECT * FROM s2"

FACT_QUOTE_INCREMENTAL_SQL = _STAGING_AFTER_BATCH + """,
fmark AS (SELECT max(load_timestamp) AS m FROM stg),
fdelta AS (
  SELECT quote_ref, customer_ref, loan_type, brand, loan_value, loan_term,
         event_timestamp, load_timestamp
  FROM s2, fmark WHERE fmark.m IS NULL OR s2.load_timestamp > fmark.m
)
SELECT quote_ref, customer_ref, loan_type, brand, loan_value, loan_term,
       event_timestamp, load_timestamp
FROM stg WHERE quote_ref NOT IN (SELECT quote_ref FROM fdelta)
UNION ALL SELECT * FROM fdelta"""

DIM_APPLICATIONS_INCREMENTAL_SQL = _STAGING_AFTER_BATCH + """,
stored AS (SELECT * FROM stg WHERE application_ref IS NOT NULL),
amark AS (SELECT max(load_timestamp) AS m FROM stored),
adelta AS (
  SELECT * FROM s2, amark
  WHERE s2.application_ref IS NOT NULL AND (amark.m IS NULL OR s2.load_timestamp > amark.m)
)
SELECT quote_ref, application_ref, loan_ref, previous_loan_ref, income_check_id, income_check,
       mortgage_check_id, mortgage_check, bills_check_id, bills_check, status,
       event_timestamp, load_timestamp
FROM stored WHERE quote_ref NOT IN (SELECT quote_ref FROM adelta)
UNION ALL
SELECT quote_ref, application_ref, loan_ref, previous_loan_ref, income_check_id, income_check,
       mortgage_check_id, mortgage_check, bills_check_id, bills_check, status,
       event_timestamp, load_timestamp
FROM adelta"""

_LATEST_CUSTOMER_ORDER = """PARTITION BY customer_ref ORDER BY
    event_timestamp DESC NULLS LAST, quote_ref DESC, load_timestamp DESC,
    income DESC NULLS LAST, mortgage DESC NULLS LAST, bills DESC NULLS LAST,
    postcode DESC NULLS LAST, phone_number DESC NULLS LAST"""

DIM_CUSTOMER_INCREMENTAL_SQL = _STAGING_AFTER_BATCH + """,
stored AS (
  SELECT customer_ref, income, mortgage, bills, postcode, phone_number,
         event_timestamp, load_timestamp
  FROM stg QUALIFY row_number() OVER (""" + _LATEST_CUSTOMER_ORDER + """) = 1
),
cmark AS (SELECT coalesce(max(load_timestamp), TIMESTAMP '1900-01-01') AS m FROM stored),
ranked AS (
  SELECT customer_ref, income, mortgage, bills, postcode, phone_number,
         event_timestamp, load_timestamp
  FROM s2 QUALIFY row_number() OVER (""" + _LATEST_CUSTOMER_ORDER + """) = 1
),
winners AS (SELECT ranked.* FROM ranked, cmark WHERE ranked.load_timestamp >= cmark.m)
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.customer_ref IS NOT DISTINCT FROM s.customer_ref)
UNION ALL SELECT * FROM winners"""

# Raw quote rows with a value that does not convert, naming the failing
# columns in ascending order with their raw texts.
QUARANTINE_BAD_ROWS_SQL = "WITH " + staged() + """,
flagged AS (
  SELECT quote_ref, customer_ref, load_timestamp, list_filter([
    CASE WHEN t_bills IS NOT NULL AND bills IS NULL THEN {'n': 'bills', 'v': t_bills} END,
    CASE WHEN t_bills_check IS NOT NULL AND bills_check IS NULL THEN {'n': 'bills_check', 'v': t_bills_check} END,
    CASE WHEN t_bills_check_id IS NOT NULL AND bills_check_id IS NULL THEN {'n': 'bills_check_id', 'v': t_bills_check_id} END,
    CASE WHEN t_time IS NOT NULL AND event_timestamp IS NULL THEN {'n': 'event_timestamp', 'v': t_time} END,
    CASE WHEN t_income IS NOT NULL AND income IS NULL THEN {'n': 'income', 'v': t_income} END,
    CASE WHEN t_income_check IS NOT NULL AND income_check IS NULL THEN {'n': 'income_check', 'v': t_income_check} END,
    CASE WHEN t_income_check_id IS NOT NULL AND income_check_id IS NULL THEN {'n': 'income_check_id', 'v': t_income_check_id} END,
    CASE WHEN t_loan_term IS NOT NULL AND loan_term IS NULL THEN {'n': 'loan_term', 'v': t_loan_term} END,
    CASE WHEN t_loan_value IS NOT NULL AND loan_value IS NULL THEN {'n': 'loan_value', 'v': t_loan_value} END,
    CASE WHEN t_mortgage IS NOT NULL AND mortgage IS NULL THEN {'n': 'mortgage', 'v': t_mortgage} END,
    CASE WHEN t_mortgage_check IS NOT NULL AND mortgage_check IS NULL THEN {'n': 'mortgage_check', 'v': t_mortgage_check} END,
    CASE WHEN t_mortgage_check_id IS NOT NULL AND mortgage_check_id IS NULL THEN {'n': 'mortgage_check_id', 'v': t_mortgage_check_id} END
  ], lambda x: x IS NOT NULL) AS bad
  FROM converted
)
SELECT quote_ref, customer_ref, load_timestamp, list_transform(bad, lambda x: x.n) AS bad_columns,
  list_transform(bad, lambda x: x.v) AS raw_values
FROM flagged WHERE len(bad) > 0"""

# The daily run's report: customer_detail over the incrementally updated
# customer, application and quote tables.
DAILY_REFRESH_SQL = ("WITH inc_cust AS (" + DIM_CUSTOMER_INCREMENTAL_SQL + "),\n"
                     "inc_apps AS (" + DIM_APPLICATIONS_INCREMENTAL_SQL + "),\n"
                     "inc_quotes AS (" + FACT_QUOTE_INCREMENTAL_SQL + "),"
                     + customer_detail_body("inc_cust", "inc_apps", "inc_quotes"))

_NOT_NULL = "(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
_UNIQUE = ("(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
           "GROUP BY 1 HAVING count(*) > 1))")

# Every declared key check, evaluated on the six models built over the feed.
QUALITY_REPORT_SQL = "WITH " + staged() + """,
m_stg_loans AS (SELECT * FROM stg),
m_fact_quote AS (SELECT quote_ref, customer_ref,
  loan_type, brand, loan_value, loan_term, event_timestamp, load_timestamp FROM stg),
m_dim_applications AS (SELECT * FROM stg WHERE application_ref IS NOT NULL),
m_dim_customer AS (""" + DIM_CUSTOMER_SQL + """),
m_application_agg AS (""" + APPLICATION_AGG_SQL + """),
m_customer_detail AS (""" + CUSTOMER_DETAIL_SQL + """),
computed AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{m}' AS model_name, '{kind}' AS check_type, '{c}' AS column_name, "
    + (_UNIQUE if kind == "unique" else _NOT_NULL).format(t=f"m_{m}", c=c) + " AS failures"
    for m, cols in (("stg_loans", ("quote_ref",)),
                    ("dim_customer", ("customer_ref", "load_timestamp")),
                    ("dim_applications", ("quote_ref", "application_ref", "load_timestamp")),
                    ("fact_quote", ("quote_ref", "customer_ref", "load_timestamp")),
                    ("application_agg", ("quote_ref", "customer_ref")),
                    ("customer_detail", ("customer_ref",)))
    for c in cols for kind in ("unique", "not_null")) + """
)
SELECT q.check_id, q.model_name, q.check_type, q.column_name, x.failures,
  coalesce(x.failures = 0, false) AS passed
FROM quality_checks q LEFT JOIN computed x
  ON x.model_name = q.model_name AND x.check_type = q.check_type AND x.column_name = q.column_name"""

_MODELS = {"stg_loans": STG_LOANS_SQL, "fact_quote": FACT_QUOTE_SQL, "dim_applications": DIM_APPLICATIONS_SQL,
           "dim_customer": DIM_CUSTOMER_SQL, "application_agg": APPLICATION_AGG_SQL,
           "customer_detail": CUSTOMER_DETAIL_SQL}


def _candidate(number: int, rows: str) -> str:
    """Sizes and failed checks of the six models, with the relation ``rows`` in the feed's place."""
    sizes = "\nUNION ALL ".join(f"SELECT '{m}' AS model_name, count(*) AS n FROM ({sql})" for m, sql in _MODELS.items())
    return f"""(WITH quote_feed AS (SELECT * FROM {rows}), sizes AS ({sizes}), report AS ({QUALITY_REPORT_SQL})
  SELECT {number} AS candidate, model_name, n AS candidate_rows,
    (SELECT count(*) FROM report r WHERE r.model_name = s.model_name AND NOT passed) AS failed_checks,
    (SELECT bool_and(passed) FROM report) AS released
  FROM sizes s)"""


# Production holds the rows of the last candidate that passed all its checks.
RELEASE_CHECKED_MODELS_SQL = """WITH history AS (SELECT * FROM quote_feed),
single AS (
  SELECT * FROM quote_feed
  WHERE quote_ref NOT IN (SELECT quote_ref FROM (""" + STG_LOANS_SQL + """) GROUP BY 1 HAVING count(*) > 1)
),
extended AS (SELECT * FROM quote_feed UNION ALL SELECT * FROM quote_batch),
offered AS (
""" + "\nUNION ALL ".join(_candidate(i, rows) for i, rows in enumerate(("history", "single", "extended"), 1)) + """
)
SELECT *, last_value(CASE WHEN released THEN candidate_rows END IGNORE NULLS) OVER (
  PARTITION BY model_name ORDER BY candidate ROWS UNBOUNDED PRECEDING) AS production_rows
FROM offered"""
