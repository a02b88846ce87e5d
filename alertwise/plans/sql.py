"""Reference SQL for the jobs, written for DuckDB over the input tables registered
as views under their names (``tx_history``, ``tx_messages``, ``alert_lines``).

Each statement restates what a job returns in plain SQL, independently of the
Spark code, so tests can compare the two. Jobs whose output depends on the run
(processing time, files written) or on Spark's own JSON parser have none.
"""

# The four rules, score, level and fired-rule labels over ``tx_history``.
SCORED_TRANSACTIONS_CTE = """
scored AS (
  SELECT *,
    rule_high_amount + rule_electronics + rule_night + rule_electronics_high AS risk_score
  FROM (
    SELECT *,
      CASE WHEN amount > 3000 THEN 2 ELSE 0 END AS rule_high_amount,
      CASE WHEN category = 'elektronika' THEN 1 ELSE 0 END AS rule_electronics,
      CASE WHEN hour < 6 THEN 2 ELSE 0 END AS rule_night,
      CASE WHEN amount > 1000 AND category = 'elektronika' THEN 1 ELSE 0 END AS rule_electronics_high
    FROM tx_history
  )
),
leveled AS (
  SELECT *,
    CASE WHEN risk_score >= 5 THEN 'CRITICAL' WHEN risk_score >= 3 THEN 'HIGH'
         WHEN risk_score >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM scored
)
"""

SCORE_DISTRIBUTION_OF_TRANSACTIONS = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT CAST(risk_score AS INTEGER) AS risk_score, risk_level, COUNT(*) AS n
FROM leveled GROUP BY 1, 2
"""

LEVEL_DISTRIBUTION_OF_TRANSACTIONS = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT risk_level, COUNT(*) AS n FROM leveled GROUP BY 1
"""

RULE_HIT_COUNTS = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT 'HIGH_AMOUNT' AS rule, 2 AS points, COUNT(*) FILTER (WHERE rule_high_amount > 0) AS n_fired FROM scored
UNION ALL SELECT 'ELECTRONICS', 1, COUNT(*) FILTER (WHERE rule_electronics > 0) FROM scored
UNION ALL SELECT 'NIGHT_TX', 2, COUNT(*) FILTER (WHERE rule_night > 0) FROM scored
UNION ALL SELECT 'ELEC+HIGH_AMT', 1, COUNT(*) FILTER (WHERE rule_electronics_high > 0) FROM scored
"""

ALERT_RATE_BY_STORE = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT store, COUNT(*) AS n_transactions, COUNT(*) FILTER (WHERE risk_score >= 3) AS n_alerts,
       (COUNT(*) FILTER (WHERE risk_score >= 3))::DOUBLE / COUNT(*) AS alert_rate
FROM scored WHERE store IS NOT NULL GROUP BY store
"""

ALERT_RATE_BY_HOUR = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT hour, COUNT(*) AS n_transactions, COUNT(*) FILTER (WHERE risk_score >= 3) AS n_alerts,
       (COUNT(*) FILTER (WHERE risk_score >= 3))::DOUBLE / COUNT(*) AS alert_rate
FROM scored WHERE hour IS NOT NULL GROUP BY hour
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_TRANSACTIONS_CTE}, t AS (SELECT range::INTEGER AS threshold FROM range(0, 8))
SELECT t.threshold,
       (SELECT COUNT(*) FROM scored WHERE risk_score >= t.threshold) AS n_alerts,
       (SELECT COUNT(*) FROM scored WHERE risk_score >= t.threshold)::DOUBLE
         / NULLIF((SELECT COUNT(*) FROM scored), 0) AS share
FROM t
"""

SUSPICIOUS_TRANSACTIONS = """
SELECT *, COALESCE(amount > 3000, FALSE) OR COALESCE(hour < 6, FALSE) AS suspicious FROM tx_history
"""

SUSPICION_CROSSTAB = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT COALESCE(amount > 3000, FALSE) OR COALESCE(hour < 6, FALSE) AS suspicious,
       risk_score >= 3 AS is_alert, COUNT(*) AS n
FROM scored GROUP BY 1, 2
"""

HOUR_FIELD_MISMATCH = r"""
WITH t AS (
  SELECT *, regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$', ['d', 't']) AS p
  FROM tx_history
), h AS (
  SELECT * EXCLUDE (p),
    CASE WHEN p.d <> '' AND try_strptime(p.d || ' ' || p.t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(p.t, 1, 2) AS INTEGER) END AS ts_hour
  FROM t
)
SELECT * FROM h WHERE hour IS NOT NULL AND ts_hour IS NOT NULL AND hour <> ts_hour
"""

DUPLICATE_PAYLOADS = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tx_messages WHERE value IS NOT NULL)
SELECT decode(value) AS value_text, COUNT(*) AS n_records, MIN("timestamp") AS first_seen
FROM r GROUP BY value HAVING COUNT(*) >= 2
"""

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM tx_messages),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM o)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt - "offset" > 1
"""

# The archive: CSV lines of part files parsed into typed alerts. Fields split on
# commas outside double quotes; quoted fields lose their quotes and a backslash
# followed by a character becomes that character; an unquoted empty field is
# null. Files with any data line whose field count differs from the header's
# are skipped; columns map by header name.
ARCHIVE_CTE = r"""
lines AS (
  SELECT file_name, line_no, line, line_no > 1 AS is_data,
         regexp_extract_all(CASE WHEN line_no > 0 THEN ',' || COALESCE(line, '') END, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1) AS toks
  FROM alert_lines WHERE regexp_matches(file_name, '(^|/)part-[^/]*\.csv$')
),
files AS (
  SELECT f.file_name, f.n_rows, f.min_fields, f.max_fields,
         COALESCE(len(h.toks), 0) AS n_columns,
         list_transform(h.toks, lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                           THEN regexp_replace(x[2:len(x) - 1], '\\(.)', '\1', 'g')
                                           WHEN x = '' THEN NULL ELSE x END) AS names
  FROM (SELECT file_name, COUNT(*) FILTER (WHERE is_data) AS n_rows,
               MIN(len(toks)) FILTER (WHERE is_data) AS min_fields,
               MAX(len(toks)) FILTER (WHERE is_data) AS max_fields
        FROM lines GROUP BY file_name) f
  LEFT JOIN (SELECT file_name, toks FROM lines WHERE line_no = 1) h USING (file_name)
),
good AS (
  SELECT * FROM files WHERE n_rows > 0 AND min_fields = n_columns AND max_fields = n_columns
),
raw AS (
  SELECT g.names,
         list_transform(l.toks, lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                           THEN regexp_replace(x[2:len(x) - 1], '\\(.)', '\1', 'g')
                                           WHEN x = '' THEN NULL ELSE x END) AS vals
  FROM lines l JOIN good g USING (file_name) WHERE l.is_data
),
cols AS (
  SELECT
    vals[list_position(names, 'tx_id')] AS tx_id,
    vals[list_position(names, 'user_id')] AS user_id,
    vals[list_position(names, 'amount')] AS amount_text,
    vals[list_position(names, 'category')] AS category,
    vals[list_position(names, 'store')] AS store,
    vals[list_position(names, 'payment_method')] AS payment_method,
    vals[list_position(names, 'hour')] AS hour_text,
    vals[list_position(names, 'timestamp')] AS timestamp_text,
    vals[list_position(names, 'risk_score')] AS score_text,
    vals[list_position(names, 'risk_level')] AS risk_level,
    vals[list_position(names, 'triggered_rules')] AS triggered_rules,
    vals[list_position(names, 'processed_at')] AS processed_text
  FROM raw
),
archive AS (
  SELECT tx_id, user_id,
    CASE WHEN NOT isnan(TRY_CAST(amount_text AS DOUBLE)) THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
    category, store, payment_method,
    CASE WHEN TRY_CAST(hour_text AS DOUBLE) = floor(TRY_CAST(hour_text AS DOUBLE))
          AND abs(TRY_CAST(hour_text AS DOUBLE)) < 2147483647 THEN CAST(TRY_CAST(hour_text AS DOUBLE) AS INTEGER) END AS hour,
    CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         THEN try_strptime(timestamp_text, '%Y-%m-%dT%H:%M:%S') END AS timestamp,
    CASE WHEN TRY_CAST(score_text AS DOUBLE) = floor(TRY_CAST(score_text AS DOUBLE))
          AND abs(TRY_CAST(score_text AS DOUBLE)) < 2147483647 THEN CAST(TRY_CAST(score_text AS DOUBLE) AS INTEGER) END AS risk_score,
    risk_level, triggered_rules,
    TRY_CAST(processed_text AS TIMESTAMPTZ) AS processed_at
  FROM cols
)
"""

ARCHIVE_ROWS = f"WITH {ARCHIVE_CTE} SELECT * FROM archive"

ARCHIVE_ALERT_COUNT = f"WITH {ARCHIVE_CTE} SELECT COUNT(*) AS n FROM archive"

ARCHIVE_MEAN_AMOUNT = f"WITH {ARCHIVE_CTE} SELECT AVG(amount) AS mean_amount FROM archive"

ARCHIVE_MEDIAN_AMOUNT = f"WITH {ARCHIVE_CTE} SELECT MEDIAN(amount) AS median_amount FROM archive"

ARCHIVE_MAX_AMOUNT = f"WITH {ARCHIVE_CTE} SELECT MAX(amount) AS max_amount FROM archive"

ARCHIVE_LEVEL_KPIS = f"""WITH {ARCHIVE_CTE}
SELECT COUNT(*) FILTER (WHERE risk_level = 'CRITICAL') AS n_critical,
       COUNT(*) FILTER (WHERE risk_level = 'HIGH') AS n_high FROM archive"""

ARCHIVE_DASHBOARD_KPIS = f"""WITH {ARCHIVE_CTE}
SELECT COUNT(*) AS n, AVG(amount) AS mean_amount,
       COUNT(*) FILTER (WHERE risk_level = 'CRITICAL') AS n_critical,
       COUNT(*) FILTER (WHERE risk_level = 'HIGH') AS n_high FROM archive"""

ARCHIVE_NOTEBOOK_SUMMARY = f"""WITH {ARCHIVE_CTE}
SELECT COUNT(*) AS n, AVG(amount) AS mean_amount, MEDIAN(amount) AS median_amount, MAX(amount) AS max_amount
FROM archive"""


def _archive_count_by(key: str) -> str:
    return f"WITH {ARCHIVE_CTE} SELECT {key}, COUNT(*) AS n FROM archive WHERE {key} IS NOT NULL GROUP BY {key}"


ARCHIVE_ALERTS_BY_STORE = _archive_count_by("store")
ARCHIVE_ALERTS_BY_LEVEL = _archive_count_by("risk_level")
ARCHIVE_ALERTS_BY_CATEGORY = _archive_count_by("category")
ARCHIVE_SCORE_DISTRIBUTION = _archive_count_by("risk_score")
ARCHIVE_ALERTS_BY_PAYMENT_METHOD = _archive_count_by("payment_method")

ARCHIVE_ALERTS_BY_USER = f"""WITH {ARCHIVE_CTE}, c AS (
  SELECT user_id, COUNT(*) AS n FROM archive WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, n, n::DOUBLE / SUM(n) OVER () AS share FROM c"""

ARCHIVE_ALERTS_BY_DAY = f"""WITH {ARCHIVE_CTE}
SELECT CAST(timestamp AS DATE) AS day, risk_level, COUNT(*) AS n
FROM archive WHERE timestamp IS NOT NULL AND risk_level IS NOT NULL GROUP BY 1, 2"""

ARCHIVE_REPEAT_OFFENDER_USERS = f"""WITH {ARCHIVE_CTE}
SELECT user_id, COUNT(*) AS n_alerts, COUNT(DISTINCT CAST(timestamp AS DATE)) AS n_days,
       MIN(CAST(timestamp AS DATE)) AS first_day, MAX(CAST(timestamp AS DATE)) AS last_day
FROM archive WHERE user_id IS NOT NULL GROUP BY user_id
HAVING COUNT(DISTINCT CAST(timestamp AS DATE)) >= 2"""

ARCHIVE_ALERTS_BY_HOUR = f"""WITH {ARCHIVE_CTE}
SELECT hour, COUNT(*) AS n, hour < 6 AS is_night FROM archive WHERE hour IS NOT NULL GROUP BY hour"""

ARCHIVE_CATEGORY_SHARE = f"""WITH {ARCHIVE_CTE}, c AS (
  SELECT category, COUNT(*) AS n FROM archive WHERE category IS NOT NULL GROUP BY category)
SELECT category, n, 100.0 * n / SUM(n) OVER () AS pct FROM c"""

ARCHIVE_HAS_ALERTS = f"WITH {ARCHIVE_CTE} SELECT COUNT(*) > 0 AS has_alerts FROM archive"

ARCHIVE_AMOUNT_HISTOGRAM = f"""WITH {ARCHIVE_CTE},
v AS (SELECT amount AS v FROM archive WHERE amount IS NOT NULL),
r AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo0,
             CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi0 FROM v),
b AS (SELECT range::INTEGER AS bin FROM range(0, 30)),
e AS (SELECT b.bin, r.lo0 + b.bin * ((r.hi0 - r.lo0) / 30.0) AS lo,
             CASE WHEN b.bin = 29 THEN r.hi0 ELSE r.lo0 + (b.bin + 1) * ((r.hi0 - r.lo0) / 30.0) END AS hi
      FROM b, r WHERE r.lo0 IS NOT NULL)
SELECT e.bin, e.lo, e.hi,
       (SELECT COUNT(*) FROM v WHERE v.v >= e.lo AND (v.v < e.hi OR (e.bin = 29 AND v.v <= e.hi))) AS n
FROM e"""


def _corr(x: str, y: str) -> str:
    if x == y:
        return f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN var_pop({x}) > 0 THEN 1.0 END AS r FROM archive"
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r FROM archive"
    )


ARCHIVE_CORRELATION_MATRIX = f"WITH {ARCHIVE_CTE} " + " UNION ALL ".join(
    _corr(x, y) for x in ("amount", "hour", "risk_score") for y in ("amount", "hour", "risk_score")
)

ARCHIVE_NEWEST_ORDER = """processed_at DESC NULLS LAST, tx_id ASC NULLS LAST, user_id ASC NULLS LAST,
  amount ASC NULLS LAST, category ASC NULLS LAST, store ASC NULLS LAST, payment_method ASC NULLS LAST,
  hour ASC NULLS LAST, timestamp ASC NULLS LAST, risk_score ASC NULLS LAST, risk_level ASC NULLS LAST,
  triggered_rules ASC NULLS LAST"""

ARCHIVE_NEWEST_FIRST = f"""WITH {ARCHIVE_CTE}
SELECT row_number() OVER (ORDER BY {ARCHIVE_NEWEST_ORDER}) AS rank, * FROM archive"""

ARCHIVE_AMOUNT_TIMELINE = f"""WITH {ARCHIVE_CTE}, r AS (
  SELECT row_number() OVER (ORDER BY {ARCHIVE_NEWEST_ORDER}) AS rank, * FROM archive)
SELECT rank, timestamp, amount, risk_level, tx_id, category, store FROM r WHERE rank <= 300"""

ARCHIVE_LATEST_ALERTS = f"""WITH {ARCHIVE_CTE}, r AS (
  SELECT row_number() OVER (ORDER BY {ARCHIVE_NEWEST_ORDER}) AS rank, * FROM archive)
SELECT rank, tx_id, user_id, amount, category, store, hour, risk_score, risk_level, triggered_rules, timestamp
FROM r WHERE rank <= 100"""

ARCHIVE_CONSISTENCY = f"""WITH {ARCHIVE_CTE}, e AS (
  SELECT *, CAST(s AS INTEGER) AS expected_score,
    CASE WHEN s >= 5 THEN 'CRITICAL' WHEN s >= 3 THEN 'HIGH' WHEN s >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS expected_level
  FROM (SELECT *,
     (CASE WHEN amount > 3000 THEN 2 ELSE 0 END) + (CASE WHEN category = 'elektronika' THEN 1 ELSE 0 END)
     + (CASE WHEN hour < 6 THEN 2 ELSE 0 END)
     + (CASE WHEN amount > 1000 AND category = 'elektronika' THEN 1 ELSE 0 END) AS s,
     concat_ws(', ',
       CASE WHEN amount > 3000 THEN 'HIGH_AMOUNT' END,
       CASE WHEN category = 'elektronika' THEN 'ELECTRONICS' END,
       CASE WHEN hour < 6 THEN 'NIGHT_TX' END,
       CASE WHEN amount > 1000 AND category = 'elektronika' THEN 'ELEC+HIGH_AMT' END) AS expected_rules
   FROM archive))
SELECT tx_id, user_id, amount, category, store, payment_method, hour, timestamp, risk_score, risk_level,
       triggered_rules, processed_at, expected_score, expected_level, expected_rules
FROM e WHERE risk_score IS DISTINCT FROM expected_score OR risk_level IS DISTINCT FROM expected_level
   OR triggered_rules IS DISTINCT FROM expected_rules"""

# Job name -> the statement that states its result.
REFERENCE_SQL = {
    "score_distribution_all": SCORE_DISTRIBUTION_OF_TRANSACTIONS,
    "level_distribution_all": LEVEL_DISTRIBUTION_OF_TRANSACTIONS,
    "rule_hit_counts": RULE_HIT_COUNTS,
    "alert_rate_by_store": ALERT_RATE_BY_STORE,
    "threshold_sweep": THRESHOLD_SWEEP,
    "alert_rate_by_hour": ALERT_RATE_BY_HOUR,
    "flag_suspicious": SUSPICIOUS_TRANSACTIONS,
    "suspicion_crosstab": SUSPICION_CROSSTAB,
    "hour_field_mismatch": HOUR_FIELD_MISMATCH,
    "duplicate_payloads": DUPLICATE_PAYLOADS,
    "offset_gaps": OFFSET_GAPS,
    "load_alert_archive": ARCHIVE_ROWS,
    "alert_count": ARCHIVE_ALERT_COUNT,
    "mean_alert_amount": ARCHIVE_MEAN_AMOUNT,
    "median_alert_amount": ARCHIVE_MEDIAN_AMOUNT,
    "max_alert_amount": ARCHIVE_MAX_AMOUNT,
    "level_kpis": ARCHIVE_LEVEL_KPIS,
    "dashboard_kpis": ARCHIVE_DASHBOARD_KPIS,
    "notebook_summary": ARCHIVE_NOTEBOOK_SUMMARY,
    "alerts_by_store": ARCHIVE_ALERTS_BY_STORE,
    "alerts_by_level": ARCHIVE_ALERTS_BY_LEVEL,
    "alerts_by_category": ARCHIVE_ALERTS_BY_CATEGORY,
    "score_distribution": ARCHIVE_SCORE_DISTRIBUTION,
    "alerts_by_hour": ARCHIVE_ALERTS_BY_HOUR,
    "alerts_by_user": ARCHIVE_ALERTS_BY_USER,
    "alerts_by_payment_method": ARCHIVE_ALERTS_BY_PAYMENT_METHOD,
    "repeat_offender_users": ARCHIVE_REPEAT_OFFENDER_USERS,
    "alerts_by_day": ARCHIVE_ALERTS_BY_DAY,
    "category_share": ARCHIVE_CATEGORY_SHARE,
    "has_alerts": ARCHIVE_HAS_ALERTS,
    "amount_histogram": ARCHIVE_AMOUNT_HISTOGRAM,
    "correlation_matrix": ARCHIVE_CORRELATION_MATRIX,
    "newest_first": ARCHIVE_NEWEST_FIRST,
    "amount_timeline": ARCHIVE_AMOUNT_TIMELINE,
    "latest_alerts": ARCHIVE_LATEST_ALERTS,
    "alert_archive_consistency": ARCHIVE_CONSISTENCY,
}
