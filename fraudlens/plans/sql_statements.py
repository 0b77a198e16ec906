"""Plain SQL statements of what the batch jobs compute, for checking them.

They are written for an embedded SQL engine (DuckDB dialect) over the same
Parquet tables registered as views under their table names, and state each
result the slow, obvious way: whole-user windows, self-joins and exact
integer arithmetic for the currency rounding.
"""

# One row per transaction (earliest arrival), with the amount in US dollars,
# rounded half-up (away from zero) to cents in exact integer arithmetic.
TX_USD_CTE = """
tx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY received_at, source_partition, source_offset) AS rn
    FROM payment_events) WHERE rn = 1
), txu AS (
  SELECT tx.*,
         CAST(CAST(sign(CAST(tx.amount * 100 AS HUGEINT))
                   * ((2 * abs(CAST(tx.amount * 100 AS HUGEINT)) * 10000
                       + CAST(coalesce(f.units_per_usd, 1) * 10000 AS HUGEINT))
                      // (2 * CAST(coalesce(f.units_per_usd, 1) * 10000 AS HUGEINT)))
                   AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd
  FROM tx LEFT JOIN fx_rates f ON tx.currency = f.currency
)"""

CORE_RULES_SQL = """
  coalesce(is_first_device_txn AND amount_usd > 200, false) AS r_dev,
  coalesce(account_age_days < 7 AND amount_usd > 100, false) AS r_acct,
  (recipient_country IS NOT NULL AND (country_code IS NULL OR recipient_country <> country_code)) AS r_cb
"""

BAND_SQL = """
  CASE WHEN fraud_score < 0.25 THEN 'LOW' WHEN fraud_score < 0.5 THEN 'MEDIUM'
       WHEN fraud_score < 0.75 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level,
  CASE WHEN fraud_score < 0.25 THEN 'APPROVE' WHEN fraud_score < 0.5 THEN 'CHALLENGE'
       WHEN fraud_score < 0.75 THEN 'REVIEW' ELSE 'DECLINE' END AS decision
"""

# Per-row features with whole-user range windows.
FEATURES_CTE = TX_USD_CTE + """,
feat AS (
  SELECT transaction_id, user_id, event_time, amount_usd, is_first_device_txn, account_age_days,
         country_code, recipient_country, device_id, merchant_id,
         CAST(count(*) OVER w1h AS INTEGER) AS txn_count_1h,
         CAST(avg(amount_usd) OVER w7d AS DOUBLE) AS txn_amount_avg_7d,
         CAST(count(DISTINCT merchant_id) OVER w24h AS INTEGER) AS unique_merchants_24h,
         CAST(floor((event_time - lag(event_time) OVER wo) / 1000) AS BIGINT) AS time_since_last_txn_sec,
         CASE WHEN device_id IS NOT NULL THEN CAST(floor((event_time - min(event_time) OVER wd) / 86400000) AS INTEGER) END
           AS device_age_days,
         avg(CASE WHEN recipient_country IS NOT NULL AND (country_code IS NULL OR recipient_country <> country_code)
                  THEN 1.0 ELSE 0.0 END) OVER w30d AS cross_border_ratio_30d,
         count(*) OVER wp7d AS prior_n, sum(amount_usd) OVER wp7d AS prior_sum,
         min(amount_usd) OVER wp5m AS prior_min_5m,
         count(DISTINCT country_code) OVER w30m AS countries_30m,
         row_number() OVER (PARTITION BY user_id, event_time // 3600000 ORDER BY event_time, transaction_id) AS hour_rank,
         first_value(country_code) OVER (PARTITION BY user_id ORDER BY event_time, transaction_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS home,
         row_number() OVER wo AS user_rank,
         row_number() OVER (PARTITION BY user_id, device_id ORDER BY event_time, transaction_id) AS device_rank
  FROM txu
  WINDOW wo AS (PARTITION BY user_id ORDER BY event_time, transaction_id),
         w1h AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW),
         w24h AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW),
         w7d AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 604799999 PRECEDING AND CURRENT ROW),
         w30d AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 2591999999 PRECEDING AND CURRENT ROW),
         w30m AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 1799999 PRECEDING AND CURRENT ROW),
         wp7d AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 604799999 PRECEDING AND 1 PRECEDING),
         wp5m AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 299999 PRECEDING AND 1 PRECEDING),
         wd AS (PARTITION BY user_id, device_id)
), flags AS (
  SELECT *,
    coalesce(prior_n > 0 AND amount_usd * prior_n > 3 * prior_sum, false) AS amount_anomaly,
    countries_30m >= 2 AS geo_impossible,
    coalesce(amount_usd > 500 AND prior_min_5m < 10, false) AS small_then_large,
    coalesce(is_first_device_txn AND amount_usd >= 500 AND country_code IS NOT NULL AND home IS NOT NULL
             AND country_code <> home AND user_rank > 1, false) AS account_takeover,
    hour_rank > 10 AS velocity
  FROM feat
), ext AS (
  SELECT *, CAST(least(1.0, 0.3 * r_dev::INT + 0.2 * r_acct::INT + 0.1 * r_cb::INT + 0.4 * velocity::INT
                 + 0.3 * amount_anomaly::INT + 0.4 * geo_impossible::INT + 0.5 * small_then_large::INT
                 + 0.5 * account_takeover::INT) AS DECIMAL(5,4)) AS fraud_score,
         list_filter([CASE WHEN r_dev THEN 'NEW_DEVICE_HIGH_VALUE' END, CASE WHEN r_acct THEN 'NEW_ACCOUNT_HIGH_VALUE' END,
                      CASE WHEN r_cb THEN 'CROSS_BORDER' END, CASE WHEN velocity THEN 'VELOCITY' END,
                      CASE WHEN amount_anomaly THEN 'AMOUNT_ANOMALY' END, CASE WHEN geo_impossible THEN 'GEO_IMPOSSIBLE' END,
                      CASE WHEN small_then_large THEN 'SMALL_LARGE' END, CASE WHEN account_takeover THEN 'ACCOUNT_TAKEOVER' END],
                     lambda x: x IS NOT NULL) AS rules_triggered
  FROM (SELECT *, """ + CORE_RULES_SQL + """ FROM flags)
), extended AS (
  SELECT *, """ + BAND_SQL + """ FROM ext
)"""

CORE_CTE = TX_USD_CTE + """,
core0 AS (
  SELECT *, """ + CORE_RULES_SQL + """ FROM txu
), core1 AS (
  SELECT *, CAST(least(1.0, 0.3 * r_dev::INT + 0.2 * r_acct::INT + 0.1 * r_cb::INT) AS DECIMAL(5,4)) AS fraud_score,
         list_filter([CASE WHEN r_dev THEN 'NEW_DEVICE_HIGH_VALUE' END, CASE WHEN r_acct THEN 'NEW_ACCOUNT_HIGH_VALUE' END,
                      CASE WHEN r_cb THEN 'CROSS_BORDER' END], lambda x: x IS NOT NULL) AS rules_triggered
  FROM core0
), core AS (
  SELECT *, """ + BAND_SQL + """ FROM core1
)"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes + "\n" + body
