"""Expected-result SQL (DuckDB) for the individual model steps."""

from quoteflow.plans.models_sql import (_LATEST_CUSTOMER_ORDER, _STAGING_AFTER_BATCH,
                                        APPLICATION_AGG_SQL, CUSTOMER_DETAIL_SQL, DIM_CUSTOMER_SQL,
                                        staged)

_RAW_QUOTES = "WITH " + staged() + "\n"

NULL_SENTINEL_SQL = """
SELECT quote_ref, nullif(application_ref, 'Null') AS application_ref,
  nullif(loan_ref, 'Null') AS loan_ref, nullif(previous_loan_ref, 'Null') AS previous_loan_ref,
  nullif(income_check_id, 'Null') AS income_check_id, nullif(income_check, 'Null') AS income_check,
  nullif(mortgage_check_id, 'Null') AS mortgage_check_id,
  nullif(mortgage_check, 'Null') AS mortgage_check,
  nullif(bills_check_id, 'Null') AS bills_check_id, nullif(bills_check, 'Null') AS bills_check
FROM quote_feed WHERE quote_ref IS NOT NULL"""

CAST_STRING_SQL = _RAW_QUOTES + """SELECT quote_ref, customer_ref, application_ref, loan_ref,
  loan_type, previous_loan_ref, postcode, phone_number, brand, status FROM stg"""

CAST_INT_SQL = _RAW_QUOTES + """SELECT quote_ref, income, mortgage, bills, loan_value, loan_term,
  income_check_id, mortgage_check_id, bills_check_id FROM converted"""

CAST_BOOLEAN_SQL = _RAW_QUOTES + """SELECT quote_ref, income_check, mortgage_check, bills_check
FROM converted"""

PARSE_TIMESTAMP_SQL = _RAW_QUOTES + """SELECT quote_ref, t_time AS quote_time, event_timestamp
FROM converted"""

CAST_TIMESTAMP_SQL = """SELECT quote_ref, timezone('UTC', load_timestamp) AS load_timestamp
FROM quote_feed WHERE quote_ref IS NOT NULL"""

FILTER_NOT_NULL_SQL = _RAW_QUOTES + "SELECT * FROM stg WHERE application_ref IS NOT NULL"

FILTER_EQUALS_SQL = _RAW_QUOTES + """SELECT * FROM stg
WHERE status = 'Disbursed' AND brand = 'Fernway' AND loan_type = 'New'"""

_PAIRS = "WITH " + staged() + """,
pairs AS (
  SELECT a.quote_ref, a.application_ref, a.loan_ref, a.status, a.event_timestamp,
    q.customer_ref, q.brand, q.loan_type
  FROM stg a JOIN stg q ON a.quote_ref = q.quote_ref WHERE a.application_ref IS NOT NULL
)
"""

INNER_JOIN_SQL = _PAIRS + "SELECT * FROM pairs"

LEFT_JOIN_ENRICH_SQL = CUSTOMER_DETAIL_SQL

SCALAR_SUBQUERY_FILTER_SQL = "WITH " + staged() + ",\n" + staged("quote_batch", "b_") + """
SELECT * FROM b_stg WHERE load_timestamp > (SELECT max(load_timestamp) FROM stg)"""

GROUP_COUNT_SQL = _PAIRS + """SELECT * FROM (
  SELECT customer_ref, loan_type, brand,
    count(*) FILTER (loan_ref IS NOT NULL AND status = 'Disbursed') AS disbursed_loans
  FROM pairs GROUP BY ALL) WHERE disbursed_loans > 0"""

GROUP_COUNT_DISTINCT_SQL = _PAIRS + """SELECT customer_ref, brand, count(*) AS total_applications
FROM (SELECT DISTINCT customer_ref, brand, application_ref FROM pairs) GROUP BY ALL"""

GROUP_DISTINCT_SQL = _PAIRS + """SELECT DISTINCT customer_ref, brand, application_ref,
  event_timestamp FROM pairs"""

GLOBAL_MAX_SQL = _RAW_QUOTES + """SELECT max(event_timestamp) AS max_event_timestamp,
  max(load_timestamp) AS max_load_timestamp FROM stg"""

COALESCE_DEFAULT_SQL = "WITH c AS (" + DIM_CUSTOMER_SQL + """)
SELECT coalesce(max(load_timestamp), TIMESTAMP '1900-01-01') AS mark FROM c"""

PIVOT_METRICS_SQL = "WITH d AS (" + CUSTOMER_DETAIL_SQL + "),\n" + _PAIRS.replace(
    "WITH ", "", 1) + """SELECT customer_ref, fernway_total_new_loans, fernway_total_topup_loans,
  fernway_total_repeat_loans, fernway_first_application_ref, fernway_first_loan_ref,
  tallow_total_new_loans, tallow_total_topup_loans, tallow_total_repeat_loans,
  tallow_first_application_ref, tallow_first_loan_ref, fernway_total_applications,
  tallow_total_applications
FROM d WHERE customer_ref IN (SELECT customer_ref FROM pairs)"""

LATEST_PER_NULLABLE_KEY_SQL = _RAW_QUOTES + """SELECT quote_ref, application_ref, loan_ref,
  previous_loan_ref, income_check_id, income_check, mortgage_check_id, mortgage_check,
  bills_check_id, bills_check, status, event_timestamp, load_timestamp
FROM stg WHERE application_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_ref, loan_ref ORDER BY
  event_timestamp DESC NULLS LAST, quote_ref DESC, load_timestamp DESC,
  previous_loan_ref DESC NULLS LAST, income_check_id DESC NULLS LAST,
  income_check DESC NULLS LAST, mortgage_check_id DESC NULLS LAST,
  mortgage_check DESC NULLS LAST, bills_check_id DESC NULLS LAST,
  bills_check DESC NULLS LAST, status DESC NULLS LAST) = 1"""

_EARLIEST = "ORDER BY event_timestamp NULLS LAST, quote_ref"

FIRST_APPLICATION_SQL = _PAIRS + f"""SELECT customer_ref, brand,
  first(application_ref {_EARLIEST}, application_ref) AS first_application_ref
FROM pairs GROUP BY ALL"""

FIRST_LOAN_SQL = _PAIRS + f"""SELECT customer_ref, brand,
  first(loan_ref {_EARLIEST}, loan_ref) AS first_loan_ref
FROM pairs WHERE loan_ref IS NOT NULL GROUP BY ALL"""

FIRST_VALUE_IN_SERIES_SQL = "WITH r AS (" + APPLICATION_AGG_SQL + """)
SELECT quote_ref, application_ref, first_loan_ref_in_series FROM r"""

HWM_EVENT_TIME_SQL = _STAGING_AFTER_BATCH + "\nSELECT * FROM delta"

HWM_LOAD_TIME_SQL = _STAGING_AFTER_BATCH + """
SELECT * FROM s2 WHERE (SELECT max(load_timestamp) FROM stg) IS NULL
  OR load_timestamp > (SELECT max(load_timestamp) FROM stg)"""

HWM_INCLUSIVE_SQL = _STAGING_AFTER_BATCH + """,
stored AS (
  SELECT * FROM stg QUALIFY row_number() OVER (""" + _LATEST_CUSTOMER_ORDER + """) = 1
),
ranked AS (
  SELECT customer_ref, income, mortgage, bills, postcode, phone_number,
         event_timestamp, load_timestamp
  FROM s2 QUALIFY row_number() OVER (""" + _LATEST_CUSTOMER_ORDER + """) = 1
)
SELECT * FROM ranked WHERE load_timestamp >= (
  SELECT coalesce(max(load_timestamp), TIMESTAMP '1900-01-01') FROM stored)"""
