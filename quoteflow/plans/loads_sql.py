"""Expected-result SQL (DuckDB) for the load-history audits and raw table operations."""

from quoteflow.plans.models_sql import (CURRENT_QUOTES_SQL, DIM_CUSTOMER_SQL, customer_detail_body,
                                        staged)

_RAW_TEXT = """quote_ref, customer_ref, application_ref, loan_ref, loan_type, previous_loan_ref,
  income, mortgage, bills, postcode, phone_number, brand, loan_value, loan_term,
  income_check_id, income_check, mortgage_check_id, mortgage_check, bills_check_id,
  bills_check, status, quote_time"""

# Each load faces the greatest event time of all valid rows of earlier loads.
def _marked(source: str = "quote_feed") -> str:
    return "WITH " + staged(source) + """,
loads AS (SELECT load_timestamp, max(event_timestamp) AS m FROM stg GROUP BY 1),
marks AS (
  SELECT load_timestamp, max(m) OVER (ORDER BY load_timestamp
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM loads
),
marked AS (
  SELECT s.*, k.mark,
    (k.mark IS NULL OR coalesce(s.event_timestamp > k.mark, false)) AS admitted
  FROM stg s JOIN marks k USING (load_timestamp)
)"""


_REPLAYED = """
SELECT quote_ref, customer_ref, application_ref, loan_ref, loan_type, previous_loan_ref,
  income, mortgage, bills, postcode, phone_number, brand, loan_value, loan_term,
  income_check_id, income_check, mortgage_check_id, mortgage_check, bills_check_id,
  bills_check, status, event_timestamp, load_timestamp
FROM marked WHERE admitted
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY quote_ref)"""

REPLAY_LOAD_HISTORY_SQL = _marked() + _REPLAYED

WITHDRAW_FAULTY_LOADS_SQL = _marked("""(SELECT * FROM quote_feed
    WHERE load_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'
      OR load_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00')""") + _REPLAYED

LATE_ROW_REPORT_SQL = _marked() + """
SELECT r.quote_ref, r.load_timestamp, r.event_timestamp, r.mark,
  CASE WHEN r.event_timestamp IS NULL THEN 'null_time'
       WHEN r.event_timestamp = r.mark THEN 'equal'
       WHEN EXISTS (SELECT 1 FROM stg e WHERE e.quote_ref = r.quote_ref
                    AND e.event_timestamp = r.event_timestamp
                    AND e.load_timestamp < r.load_timestamp) THEN 'replay'
       ELSE 'late' END AS reason
FROM marked r WHERE NOT r.admitted"""

LOAD_LAG_PROFILE_SQL = "WITH " + staged() + """,
loads AS (
  SELECT load_timestamp, count(*) AS rows, min(event_timestamp) AS oldest_event,
    max(event_timestamp) AS newest_event,
    lag(load_timestamp) OVER (ORDER BY load_timestamp) AS prev
  FROM stg GROUP BY load_timestamp
),
lags AS (
  SELECT load_timestamp, datediff('minute', event_timestamp, load_timestamp) AS lag,
    row_number() OVER (PARTITION BY load_timestamp
      ORDER BY datediff('minute', event_timestamp, load_timestamp)) AS k,
    count(*) OVER (PARTITION BY load_timestamp) AS n
  FROM stg WHERE event_timestamp IS NOT NULL
),
med AS (SELECT load_timestamp, lag FROM lags WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT l.load_timestamp, l.rows, l.oldest_event, l.newest_event,
  CAST(m.lag AS BIGINT) AS lag_p50_minutes,
  (SELECT count(*) FROM stg s WHERE s.load_timestamp = l.load_timestamp
     AND s.event_timestamp < l.prev) AS behind_rows
FROM loads l LEFT JOIN med m USING (load_timestamp)"""

REPLAYED_LOAD_REPORT_SQL = """
WITH loaded AS (
  SELECT DISTINCT regexp_replace(file_path, '/+', '/', 'g') AS file_path, load_timestamp
  FROM feed_loads WHERE outcome = 'loaded'
),
paths AS (
  SELECT file_path, count(*) AS loads, min(load_timestamp) AS first_load,
    max(load_timestamp) AS last_load
  FROM loaded GROUP BY 1 HAVING count(*) >= 2
)
SELECT p.file_path, p.loads, p.first_load, p.last_load,
  (SELECT count(*) FROM quote_feed q WHERE q.load_timestamp IN (
     SELECT l.load_timestamp FROM loaded l
     WHERE l.file_path = p.file_path AND l.load_timestamp > p.first_load)) AS extra_rows
FROM paths p"""

LOAD_LOG_RECONCILE_SQL = """
WITH times AS (
  SELECT load_timestamp FROM feed_loads UNION SELECT load_timestamp FROM quote_feed
  UNION SELECT load_timestamp FROM quote_batch
),
counted AS (
  SELECT t.load_timestamp,
    (SELECT count(*) FROM feed_loads f WHERE f.load_timestamp = t.load_timestamp) AS in_log,
    (SELECT count(*) FROM feed_loads f WHERE f.load_timestamp = t.load_timestamp
       AND f.outcome = 'loaded') AS loaded_in_log,
    (SELECT count(*) FROM quote_feed q WHERE q.load_timestamp = t.load_timestamp)
    + (SELECT count(*) FROM quote_batch b WHERE b.load_timestamp = t.load_timestamp) AS raw_rows
  FROM times t
)
SELECT load_timestamp, in_log, loaded_in_log, raw_rows,
  CASE WHEN in_log = 0 THEN 'unlogged'
       WHEN loaded_in_log > 0 AND raw_rows = 0 THEN 'missing_rows'
       WHEN loaded_in_log = 0 AND raw_rows > 0 THEN 'unexpected_rows'
       ELSE 'ok' END AS status
FROM counted"""

FEED_COLUMN_PROFILE_SQL = """
WITH long AS (
  SELECT load_timestamp, column_name, value
  FROM (SELECT load_timestamp, """ + _RAW_TEXT + """ FROM quote_feed)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (""" + _RAW_TEXT + """))
)
SELECT load_timestamp, column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE value = 'Null') AS null_text,
  count(DISTINCT value) AS distinct_values,
  CAST(max(length(value)) AS INTEGER) AS max_length
FROM long GROUP BY 1, 2"""

RAW_DEDUP_SQL = "SELECT " + _RAW_TEXT + """, min(load_timestamp) AS load_timestamp
FROM quote_feed GROUP BY ALL"""

STAGING_DRIFT_REPORT_SQL = "WITH " + staged() + ",\n" + staged("quote_batch", "b_") + ",\n" + \
    staged("(SELECT * FROM quote_feed UNION ALL SELECT * FROM quote_batch)", "f_") + """,
mark AS (SELECT max(event_timestamp) AS m FROM stg),
delta AS (SELECT b.* FROM b_stg b, mark WHERE mark.m IS NULL OR b.event_timestamp > mark.m),
inc AS (
  SELECT * FROM stg WHERE quote_ref NOT IN (SELECT quote_ref FROM delta)
  UNION ALL SELECT * FROM delta
),
ci AS (SELECT quote_ref, count(*) AS n FROM inc GROUP BY 1),
cf AS (SELECT quote_ref, count(*) AS n FROM f_stg GROUP BY 1),
diff AS (
  SELECT DISTINCT quote_ref FROM (
    (SELECT * FROM inc EXCEPT ALL SELECT * FROM f_stg)
    UNION ALL (SELECT * FROM f_stg EXCEPT ALL SELECT * FROM inc))
)
SELECT d.quote_ref, coalesce(ci.n, 0) AS rows_incremental, coalesce(cf.n, 0) AS rows_full,
  CASE WHEN ci.n IS NULL THEN 'missing' WHEN cf.n IS NULL THEN 'extra' ELSE 'changed' END AS kind
FROM diff d LEFT JOIN ci USING (quote_ref) LEFT JOIN cf USING (quote_ref)"""

LOAD_LINEAGE_SQL = "WITH " + staged() + """,
typed AS (SELECT load_timestamp AS t, count(*) AS n, count(application_ref) AS apps FROM stg GROUP BY 1),
profiles AS (SELECT load_timestamp AS t, count(*) AS n FROM (""" + DIM_CUSTOMER_SQL + """) GROUP BY 1),
files AS (
  SELECT load_timestamp, list_sort(list(DISTINCT file_path)) AS paths
  FROM feed_loads WHERE outcome = 'loaded' GROUP BY 1
),
loads AS (
  SELECT load_timestamp, timezone('UTC', load_timestamp) AS t, count(*) AS n, count(quote_ref) AS quotes
  FROM quote_feed GROUP BY 1
)
SELECT l.load_timestamp, coalesce(f.paths, []) AS file_paths, l.n AS raw_rows,
  l.n - l.quotes AS junk_rows, l.quotes - coalesce(s.n, 0) AS quarantined_rows,
  coalesce(s.n, 0) AS staged_rows, coalesce(s.apps, 0) AS application_rows,
  coalesce(p.n, 0) AS customer_rows
FROM loads l LEFT JOIN files f USING (load_timestamp)
LEFT JOIN typed s ON s.t = l.t LEFT JOIN profiles p ON p.t = l.t"""

BACKFILL_LATE_QUOTES_SQL = "WITH newest AS (" + CURRENT_QUOTES_SQL + """),
cust AS (
  SELECT * FROM newest QUALIFY row_number() OVER (PARTITION BY customer_ref
    ORDER BY event_timestamp DESC NULLS LAST, quote_ref DESC) = 1
),""" + customer_detail_body("cust", "newest", "newest")

PARTITION_RAW_BY_LOAD_DATE_SQL = """
SELECT *, CAST(timezone('UTC', load_timestamp) AS DATE) AS load_date FROM quote_feed"""

LOAD_STAMP_SQL = "SELECT " + _RAW_TEXT + """,
  TIMESTAMPTZ '2027-01-05 06:00:00+00' AS load_timestamp FROM quote_batch"""

RAW_CREATE_SQL = "SELECT * FROM quote_batch"

RAW_APPEND_SQL = "SELECT * FROM quote_feed UNION ALL SELECT * FROM quote_batch"

PURGE_EXPIRED_CUSTOMERS_SQL = """
SELECT * FROM quote_feed
WHERE customer_ref IS NULL OR customer_ref IN (
  SELECT customer_ref FROM quote_feed
  WHERE load_timestamp IS NULL OR load_timestamp >= TIMESTAMPTZ '2022-01-01 00:00:00+00')"""
