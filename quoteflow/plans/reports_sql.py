"""Expected-result SQL (DuckDB) for the reports over current quotes."""

from quoteflow.plans.models_sql import APPLICATION_AGG_SQL, CURRENT_QUOTES_SQL, staged

# The current version of every quote, as a CTE named ``v``.
_V = "WITH v AS (" + CURRENT_QUOTES_SQL + ")"

ORPHAN_PREVIOUS_LOANS_SQL = _V + """
SELECT previous_loan_ref, count(*) AS quotes, count(DISTINCT customer_ref) AS customers
FROM v WHERE previous_loan_ref IS NOT NULL
  AND previous_loan_ref NOT IN (SELECT loan_ref FROM v WHERE loan_ref IS NOT NULL)
GROUP BY 1"""

APPLICATION_OUTCOMES_SQL = _V + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY application_ref
    ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC) AS i,
    count(*) OVER (PARTITION BY application_ref) AS n
  FROM v WHERE application_ref IS NOT NULL
)
SELECT application_ref,
  max(CASE WHEN i = 1 THEN customer_ref END) AS customer_ref,
  max(CASE WHEN i = 1 THEN brand END) AS brand,
  min(event_timestamp) AS first_time, max(event_timestamp) AS last_time,
  count(*) AS quotes,
  coalesce(list(status ORDER BY i) FILTER (WHERE status IS NOT NULL), []) AS statuses,
  max(CASE WHEN i = n THEN status END) AS final_status,
  max(loan_ref) AS loan_ref
FROM ordered GROUP BY application_ref"""

DISBURSED_LOAN_REGISTER_SQL = _V + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY loan_ref
    ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC) AS i
  FROM v WHERE loan_ref IS NOT NULL
),
started AS (
  SELECT application_ref, min(event_timestamp) AS t0 FROM v
  WHERE application_ref IS NOT NULL GROUP BY 1
),
per_loan AS (
  SELECT loan_ref,
    max(CASE WHEN i = 1 THEN customer_ref END) AS customer_ref,
    max(CASE WHEN i = 1 THEN application_ref END) AS application_ref,
    max(CASE WHEN i = 1 THEN brand END) AS brand,
    max(CASE WHEN i = 1 THEN loan_type END) AS loan_type,
    max(CASE WHEN i = 1 THEN loan_value END) AS loan_value,
    max(CASE WHEN i = 1 THEN loan_term END) AS loan_term,
    min(CASE WHEN status = 'Disbursed' THEN event_timestamp END) AS disbursed_at,
    bool_or(status = 'Cancelled') IS TRUE AS cancelled
  FROM ordered GROUP BY loan_ref
)
SELECT p.*, CAST(datediff('minute', s.t0, p.disbursed_at) AS BIGINT) AS minutes_to_disbursal
FROM per_loan p LEFT JOIN started s ON s.application_ref = p.application_ref"""

CUSTOMER_BRAND_SUMMARY_SQL = _V + """,
fa AS (
  SELECT customer_ref, brand, application_ref FROM v WHERE application_ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_ref, brand
    ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC) = 1
),
fl AS (
  SELECT customer_ref, brand, loan_ref FROM v WHERE loan_ref IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_ref, brand
    ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC) = 1
),
agg AS (
  SELECT customer_ref, brand, count(*) AS quotes,
    count(DISTINCT application_ref) AS applications,
    count(DISTINCT CASE WHEN status = 'Disbursed' THEN loan_ref END) AS disbursed_loans
  FROM v WHERE customer_ref IS NOT NULL AND brand IS NOT NULL GROUP BY 1, 2
)
SELECT a.customer_ref, a.brand, a.quotes, a.applications, a.disbursed_loans,
  fa.application_ref AS first_application_ref, fl.loan_ref AS first_loan_ref
FROM agg a
LEFT JOIN fa ON fa.customer_ref = a.customer_ref AND fa.brand = a.brand
LEFT JOIN fl ON fl.customer_ref = a.customer_ref AND fl.brand = a.brand"""

MONTHLY_BRAND_KPIS_SQL = _V + """,
rows AS (
  SELECT *, CAST(date_trunc('month', event_timestamp) AS DATE) AS month FROM v
  WHERE event_timestamp IS NOT NULL AND brand IS NOT NULL
),
loans AS (
  SELECT month, brand, loan_ref, min(loan_value) AS val FROM rows
  WHERE status = 'Disbursed' AND loan_ref IS NOT NULL GROUP BY 1, 2, 3
),
money AS (SELECT month, brand, count(*) AS n, sum(val) AS total FROM loans GROUP BY 1, 2)
SELECT r.month, r.brand, count(*) AS quotes, count(DISTINCT r.application_ref) AS applications,
  coalesce(max(m.n), 0) AS disbursed_loans, CAST(max(m.total) AS BIGINT) AS disbursed_value
FROM rows r LEFT JOIN money m ON m.month = r.month AND m.brand = r.brand
GROUP BY r.month, r.brand"""

_REPORTED_ORDER = """event_timestamp DESC NULLS LAST, load_timestamp DESC, status DESC NULLS LAST,
    loan_ref DESC NULLS LAST, application_ref DESC NULLS LAST, brand DESC NULLS LAST, loan_value DESC NULLS LAST"""

# Every month's first report is worked out from all rows loaded by then.
RESTATED_MONTHLY_KPIS_SQL = "WITH " + staged() + """,
reports AS (
  SELECT month, (SELECT min(load_timestamp) FROM quote_feed
    WHERE load_timestamp >= timezone('UTC', CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH)) AS reported_at
  FROM (SELECT DISTINCT CAST(date_trunc('month', event_timestamp) AS DATE) AS month
        FROM stg WHERE event_timestamp IS NOT NULL)
),
versions AS (
  (SELECT 'first' AS side, r.month AS report, s.*
   FROM reports r JOIN stg s ON s.load_timestamp <= timezone('UTC', r.reported_at)
   QUALIFY row_number() OVER (PARTITION BY r.month, quote_ref ORDER BY """ + _REPORTED_ORDER + """) = 1)
  UNION ALL
  (SELECT 'now' AS side, CAST(date_trunc('month', event_timestamp) AS DATE) AS report, s.* FROM stg s
   QUALIFY row_number() OVER (PARTITION BY quote_ref ORDER BY """ + _REPORTED_ORDER + """) = 1)
),
rows AS (
  SELECT * FROM versions
  WHERE report = CAST(date_trunc('month', event_timestamp) AS DATE) AND brand IS NOT NULL
),
funnel AS (
  SELECT side, report, brand, count(*) AS quotes, count(DISTINCT application_ref) AS applications
  FROM rows GROUP BY ALL
),
money AS (
  SELECT side, report, brand, count(*) AS loans, sum(val) AS lent
  FROM (SELECT side, report, brand, loan_ref, min(loan_value) AS val FROM rows
        WHERE status = 'Disbursed' AND loan_ref IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT r.month, f.brand, r.reported_at,
""" + ", ".join(
    f"CAST(coalesce(sum({k}) FILTER (WHERE side = '{side}'), 0) AS BIGINT) AS {side}_{name}"
    for k, name in (("quotes", "quotes"), ("applications", "applications"), ("loans", "disbursed_loans"),
                    ("lent", "disbursed_value"))
    for side in ("first", "now")) + """
FROM funnel f LEFT JOIN money m USING (side, report, brand) JOIN reports r ON r.month = f.report
WHERE r.reported_at IS NOT NULL GROUP BY ALL"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _V + """,
loans AS (
  SELECT customer_ref, loan_ref, min(loan_value) AS val FROM v
  WHERE status = 'Disbursed' AND loan_ref IS NOT NULL GROUP BY 1, 2
),
money AS (SELECT customer_ref, count(*) AS n, sum(val) AS total FROM loans GROUP BY 1),
life AS (
  SELECT customer_ref, min(event_timestamp) AS first_quote_at,
    max(event_timestamp) AS last_quote_at, count(*) AS quotes,
    count(DISTINCT application_ref) AS applications
  FROM v GROUP BY 1
)
SELECT l.customer_ref, l.first_quote_at, l.last_quote_at, l.quotes, l.applications,
  coalesce(m.n, 0) AS disbursed_loans, CAST(m.total AS BIGINT) AS disbursed_value
FROM life l LEFT JOIN money m ON m.customer_ref IS NOT DISTINCT FROM l.customer_ref"""

DAILY_QUOTE_VOLUME_SQL = _V + """
SELECT CAST(event_timestamp AS DATE) AS day, brand, status, count(*) AS quotes
FROM v WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3"""

CHECK_PASS_RATES_SQL = _V + """,
runs AS (
  SELECT brand, 'income' AS "check", count(income_check) AS runs,
    count(*) FILTER (WHERE income_check) AS passes FROM v GROUP BY brand
  UNION ALL
  SELECT brand, 'mortgage', count(mortgage_check),
    count(*) FILTER (WHERE mortgage_check) FROM v GROUP BY brand
  UNION ALL
  SELECT brand, 'bills', count(bills_check), count(*) FILTER (WHERE bills_check) FROM v GROUP BY brand
)
SELECT brand, "check", runs, passes,
  CASE WHEN runs > 0 THEN CAST(passes AS DOUBLE) / runs END AS pass_rate
FROM runs"""

REUSED_APPLICATION_REFS_SQL = _V + """
SELECT application_ref, count(DISTINCT customer_ref) AS customers, count(DISTINCT brand) AS brands,
  count(DISTINCT loan_type) AS loan_types, count(DISTINCT loan_ref) AS loans
FROM v WHERE application_ref IS NOT NULL GROUP BY 1
HAVING count(DISTINCT customer_ref) > 1 OR count(DISTINCT brand) > 1
  OR count(DISTINCT loan_type) > 1 OR count(DISTINCT loan_ref) > 1"""

MULTI_DISBURSED_LOANS_SQL = "WITH " + staged() + """
SELECT loan_ref, count(*) AS disbursed_rows, count(DISTINCT quote_ref) AS quotes,
  count(DISTINCT customer_ref) AS customers
FROM stg WHERE status = 'Disbursed' AND loan_ref IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

STATUS_TRANSITIONS_SQL = _V + """,
moves AS (
  SELECT application_ref, brand, status AS to_status,
    lag(status) OVER (PARTITION BY application_ref
      ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC) AS from_status,
    row_number() OVER (PARTITION BY application_ref
      ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC) AS i
  FROM v WHERE application_ref IS NOT NULL AND status IS NOT NULL
)
SELECT brand, from_status, to_status, count(*) AS transitions,
  count(DISTINCT application_ref) AS applications
FROM moves WHERE i > 1 GROUP BY 1, 2, 3"""

CUSTOMER_ATTRIBUTE_HISTORY_SQL = _V + """,
marked AS (
  SELECT customer_ref, income, mortgage, bills, postcode, phone_number, event_timestamp,
    row_number() OVER w AS i,
    (income IS NOT DISTINCT FROM lag(income) OVER w
     AND mortgage IS NOT DISTINCT FROM lag(mortgage) OVER w
     AND bills IS NOT DISTINCT FROM lag(bills) OVER w
     AND postcode IS NOT DISTINCT FROM lag(postcode) OVER w
     AND phone_number IS NOT DISTINCT FROM lag(phone_number) OVER w) AS same
  FROM v WHERE event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY customer_ref ORDER BY event_timestamp, quote_ref)
),
starts AS (SELECT * FROM marked WHERE i = 1 OR NOT same)
SELECT customer_ref,
  CAST(row_number() OVER (PARTITION BY customer_ref ORDER BY event_timestamp, i) AS INTEGER) AS version,
  income, mortgage, bills, postcode, phone_number, event_timestamp AS valid_from,
  lead(event_timestamp) OVER (PARTITION BY customer_ref ORDER BY event_timestamp, i) AS valid_to,
  lead(event_timestamp) OVER (PARTITION BY customer_ref ORDER BY event_timestamp, i) IS NULL AS is_current
FROM starts"""

# Each loan's chain walked one step at a time, carrying the visited loans.
LOAN_CHAIN_ORIGIN_SQL = _V + """,
edges AS (
  SELECT loan_ref AS node, min(previous_loan_ref) AS nxt FROM v
  WHERE loan_ref IS NOT NULL GROUP BY 1
),
walk AS MATERIALIZED (
  WITH RECURSIVE w(start, cur, depth, seen, state) AS (
    SELECT node, node, 0, [node], 'go' FROM edges
    UNION ALL
    SELECT w.start,
      CASE WHEN e.nxt IS NULL OR list_contains(w.seen, e.nxt) THEN w.cur ELSE e.nxt END,
      CASE WHEN e.nxt IS NULL OR list_contains(w.seen, e.nxt) THEN w.depth ELSE w.depth + 1 END,
      list_append(w.seen, e.nxt),
      CASE WHEN e.nxt IS NULL THEN 'known'
           WHEN k.node IS NULL THEN 'unknown'
           WHEN list_contains(w.seen, e.nxt) THEN 'cycle'
           ELSE 'go' END
    FROM w JOIN edges e ON e.node = w.cur
    LEFT JOIN edges k ON k.node = e.nxt
    WHERE w.state = 'go'
  )
  SELECT * FROM w
)
SELECT start AS loan_ref, cur AS origin_loan_ref, CAST(depth AS INTEGER) AS depth,
  state = 'known' AS origin_known
FROM walk WHERE state <> 'go'"""

DISBURSED_COUNTS_SQL = _V + """
SELECT customer_ref, brand, loan_type, count(DISTINCT loan_ref) AS disbursed_loans
FROM v WHERE status = 'Disbursed' AND loan_ref IS NOT NULL GROUP BY 1, 2, 3"""

# The application report with each previous loan replaced by its chain's origin.
APPLICATION_AGG_SERIES_ORIGIN_SQL = ("WITH r AS (" + APPLICATION_AGG_SQL + "),\no AS ("
                                     + LOAN_CHAIN_ORIGIN_SQL + """)
SELECT r.*, CASE WHEN r.previous_loan_ref IS NULL THEN NULL
  ELSE coalesce(o.origin_loan_ref, r.previous_loan_ref) END AS series_origin_ref
FROM r LEFT JOIN o ON o.loan_ref = r.previous_loan_ref""")

TOP_UP_CHAIN_SUMMARY_SQL = ("WITH o AS (" + LOAN_CHAIN_ORIGIN_SQL + "),\nr AS ("
                            + DISBURSED_LOAN_REGISTER_SQL + """)
SELECT o.origin_loan_ref, count(*) AS top_ups, count(r.disbursed_at) AS disbursed_top_ups,
  CAST(max(o.depth) AS INTEGER) AS max_depth, CAST(sum(r.loan_value) AS BIGINT) AS topup_value
FROM o LEFT JOIN r ON r.loan_ref = o.loan_ref
WHERE o.origin_known AND o.depth >= 1
GROUP BY o.origin_loan_ref""")

APPLICATION_STAGE_TIMES_SQL = _V + """,
moves AS (
  SELECT brand, status AS to_status, event_timestamp AS t,
    lag(status) OVER w AS from_status, lag(event_timestamp) OVER w AS prev_t,
    row_number() OVER w AS i
  FROM v WHERE application_ref IS NOT NULL AND status IS NOT NULL
  WINDOW w AS (PARTITION BY application_ref ORDER BY event_timestamp ASC NULLS LAST, quote_ref ASC)
),
steps AS (
  SELECT brand, from_status, to_status, datediff('minute', prev_t, t) AS minutes
  FROM moves WHERE i > 1 AND t IS NOT NULL AND prev_t IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY brand, from_status, to_status ORDER BY minutes) AS k,
    count(*) OVER (PARTITION BY brand, from_status, to_status) AS n
  FROM steps
)
SELECT brand, from_status, to_status, count(*) AS timed_steps,
  CAST(max(CASE WHEN k = CAST(ceil(n / 2.0) AS BIGINT) THEN minutes END) AS BIGINT) AS median_minutes,
  CAST(max(minutes) AS BIGINT) AS max_minutes
FROM ranked GROUP BY 1, 2, 3"""

LOAN_BOOK_BY_MONTH_SQL = _V + ", register AS (" + DISBURSED_LOAN_REGISTER_SQL + """),
loans AS (
  SELECT brand, loan_value, CAST(date_trunc('month', disbursed_at) AS TIMESTAMP) AS opens,
    CAST(date_trunc('month', disbursed_at) AS TIMESTAMP) + to_months(CAST(loan_term AS INTEGER)) AS matures
  FROM register WHERE disbursed_at IS NOT NULL AND NOT cancelled AND loan_term >= 1
),
months AS (
  SELECT brand, unnest(generate_series(min(opens), (SELECT max(event_timestamp) FROM v), INTERVAL 1 MONTH)) AS m
  FROM loans GROUP BY brand
)
SELECT CAST(m AS DATE) AS month, months.brand, count(*) FILTER (WHERE m = opens) AS opened,
  count(*) FILTER (WHERE m = matures) AS matured,
  count(*) FILTER (WHERE m >= opens AND m < matures) AS live_loans,
  CAST(coalesce(sum(loan_value) FILTER (WHERE m >= opens AND m < matures), 0) AS BIGINT) AS live_value
FROM months JOIN loans ON loans.brand IS NOT DISTINCT FROM months.brand
GROUP BY m, months.brand"""

CUSTOMER_CHURN_BY_BRAND_SQL = _V + """,
r AS (
  SELECT customer_ref, brand, event_timestamp AS t, status = 'Disbursed' AND loan_ref IS NOT NULL AS lent
  FROM v WHERE customer_ref IS NOT NULL AND brand IS NOT NULL AND event_timestamp IS NOT NULL
),
months AS (
  SELECT brand, unnest(generate_series(CAST(date_trunc('month', min(t)) AS TIMESTAMP),
    (SELECT max(t) FROM r), INTERVAL 1 MONTH)) AS m
  FROM r WHERE lent GROUP BY brand
),
state AS (
  SELECT m, months.brand, customer_ref, max(t) AS heard, max(t) FILTER (WHERE lent) AS borrowed
  FROM months JOIN r ON r.brand = months.brand AND t < m + INTERVAL 1 MONTH
  GROUP BY m, months.brand, customer_ref
)
SELECT CAST(m AS DATE) AS month, brand, count(borrowed) AS borrowers,
  count(*) FILTER (WHERE heard = borrowed AND borrowed < m - INTERVAL 11 MONTH) AS churned_customers
FROM state GROUP BY m, brand"""

CUSTOMER_PEAK_EXPOSURE_SQL = (
    "WITH " + staged() + ", register AS (" + DISBURSED_LOAN_REGISTER_SQL.replace(_V, """
WITH v AS (SELECT * FROM stg QUALIFY row_number() OVER (PARTITION BY quote_ref ORDER BY """ + _REPORTED_ORDER
                                                                                + ") = 1)") + """),
loans AS (
  SELECT customer_ref, brand, coalesce(loan_value, 0) AS lent, disbursed_at AS opens,
    disbursed_at + to_months(CAST(loan_term AS INTEGER)) AS ends
  FROM register
  WHERE customer_ref IS NOT NULL AND disbursed_at IS NOT NULL AND NOT cancelled AND loan_term >= 1
),
moments AS (
  SELECT customer_ref, opens AS t FROM loans UNION SELECT customer_ref, ends FROM loans
)
SELECT customer_ref, CAST(sum(lent) AS BIGINT) AS peak_value, t AS peak_at, count(*) AS peak_loans,
  count(DISTINCT brand) AS peak_brands
FROM moments JOIN loans USING (customer_ref) WHERE opens <= t AND t < ends
GROUP BY customer_ref, t
QUALIFY row_number() OVER (PARTITION BY customer_ref ORDER BY sum(lent) DESC, t) = 1""")
