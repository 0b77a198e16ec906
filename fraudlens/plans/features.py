"""Feature, identity and velocity jobs over the transaction archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.operators import features as feat
from fraudlens.operators import velocity as vel
from fraudlens.operators.dedupe import dedupe_report, transactions
from fraudlens.operators.scoring import score_core
from fraudlens.operators.validation import validate
from fraudlens.plans.sql_statements import BAND_SQL, CORE_CTE, CORE_RULES_SQL, FEATURES_CTE, TX_USD_CTE, with_ctes
from fraudlens.plans.scoring import ENRICH_INPUTS, RULE_INPUTS, history_output, load_for, load_usd
from fraudlens.schemas import FEATURES_STRUCT
from fraudlens.sources import tables

ID_COLS = ["transaction_id", "user_id", "event_time"]


def _tx(spark, tables_dir, columns=None):
    return transactions(tables.payment_events(spark, tables_dir), columns)


def txn_count_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, the user's transactions in the trailing hour."""
    return history_output(spark, tables_dir, "txn_count_1h")


def txn_amount_avg_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, the user's mean USD amount over the trailing seven days."""
    return history_output(spark, tables_dir, "txn_amount_avg_7d")


def unique_merchants_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, distinct merchants the user paid in the trailing 24 hours."""
    return history_output(spark, tables_dir, "unique_merchants_24h")


def time_since_last_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, whole seconds since the user's previous transaction."""
    return history_output(spark, tables_dir, "time_since_last_txn_sec")


def device_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, whole days since the user's device was first seen."""
    return history_output(spark, tables_dir, "device_age_days")


def cross_border_ratio_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, the cross-border share of the user's last 30 days."""
    return history_output(spark, tables_dir, "cross_border_ratio_30d")


def enriched(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return feat.enrich(load_usd(spark, tables_dir, ENRICH_INPUTS + list(keep)), need=feat.SIX_FEATURES, keep=keep)


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole enrichment stage: every transaction with its six rolling features."""
    return enriched(spark, tables_dir).select(*ID_COLS, "amount_usd", *feat.SIX_FEATURES)


def first_device_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First use of a device decided from history, next to the producer's flag."""
    keep = ["device_id", "is_first_device_txn"]
    out = feat.enrich(load_for(spark, tables_dir, {"first_seen"}, keep), need={"first_seen"}, keep=keep)
    flag = F.col("is_first_device_txn")
    return out.select(
        "transaction_id", "user_id", "device_id", "first_seen", flag.alias("flag"),
        F.when(flag.isNotNull() & F.col("first_seen").isNotNull(), flag != F.col("first_seen"))
        .alias("mismatch"))


def user_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's home country: the country of their first transaction."""
    first = F.min(F.struct(F.col("event_time").alias("t"), F.col("transaction_id").alias("id"),
                           F.col("country_code").alias("c")))
    return (_tx(spark, tables_dir, ["country_code"]).groupBy("user_id")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("txn_total"))
            .select("user_id", F.col("_f.c").alias("home_country"), F.col("_f.t").alias("first_event_time"),
                    "txn_total"))


def latest_features(tx_usd: DataFrame) -> DataFrame:
    # The features of each user's most recent transaction.
    last = F.max_by(F.struct("transaction_id", "event_time", *feat.SIX_FEATURES),
                    F.struct("event_time", "transaction_id"))
    return (feat.enrich(tx_usd, need=feat.SIX_FEATURES).groupBy("user_id").agg(last.alias("_l"))
            .select("user_id", "_l.transaction_id", "_l.event_time",
                    *[F.col(f"_l.{c}").alias(c) for c in feat.SIX_FEATURES]))


def online_feature_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current online features: those of their most recent transaction."""
    return latest_features(load_usd(spark, tables_dir, ENRICH_INPUTS))


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction (earliest arrival), all its columns, with its copy
    and record counts."""
    return dedupe_report(tables.payment_events(spark, tables_dir))


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's violations of the required fields and enumerations."""
    return validate(_tx(spark, tables_dir)).select(
        "transaction_id", "violations", "is_first_device_txn", "is_valid")


def user_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's transactions per clock hour, to tune the velocity limit."""
    return vel.hourly_counts(_tx(spark, tables_dir, ["device_id"])).withColumn(
        "over_limit", F.col("txn_count") > F.lit(C.VELOCITY_LIMIT))


def velocity_alerts(spark: SparkSession, tables_dir: str, limit: int = C.VELOCITY_LIMIT) -> DataFrame:
    """Users with more than ``limit`` transactions in one clock hour."""
    return vel.velocity_alerts(_tx(spark, tables_dir, []), limit)


def score_records(spark: SparkSession, tables_dir: str, scored_at_ms: int = C.DEFAULT_SCORED_AT_MS,
                  model_version: str = C.DEFAULT_MODEL_VERSION) -> DataFrame:
    """The outbound score record: core score, level, decision, rules, the six
    features (-1 for no previous transaction), latency, model and scoring time."""
    e = feat.enrich(load_usd(spark, tables_dir, ENRICH_INPUTS), need=feat.SIX_FEATURES, keep=RULE_INPUTS)
    s = score_core(e)
    features = F.struct(*[
        (F.coalesce(F.col(c), F.lit(-1).cast("long")) if c == "time_since_last_txn_sec" else F.col(c))
        .cast(FEATURES_STRUCT[c].dataType).alias(c) for c in feat.SIX_FEATURES])
    return s.select(
        "transaction_id", "user_id", F.col("fraud_score").cast("double").alias("fraud_score"),
        "risk_level", "decision", "rules_triggered", features.alias("features"),
        (F.lit(scored_at_ms) - F.col("event_time")).cast("long").alias("processing_latency_ms"),
        F.lit(model_version).alias("model_version"), F.lit(scored_at_ms).cast("long").alias("scored_at"))


def encode_score_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score record as one JSON text with explicit nulls, for the score topic."""
    from fraudlens.functions.json import score_json
    recs = score_records(spark, tables_dir)
    return recs.select("transaction_id", score_json(recs.columns).alias("value"))


def score_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core scores and velocity alerts in one score-shaped feed."""
    tx = load_usd(spark, tables_dir)
    scores = score_core(tx).select(
        "transaction_id", "user_id", F.lit("score").alias("kind"), "fraud_score", "risk_level",
        "decision", "rules_triggered")
    alerts = vel.alerts_as_scores(vel.velocity_alerts(tx)).select(
        "transaction_id", "user_id", F.lit("velocity").alias("kind"), "fraud_score", "risk_level",
        "decision", "rules_triggered")
    return scores.unionByName(alerts)


# --------------------------------------------------------------------------
# The same results stated as plain SQL, for checking the jobs above.
# --------------------------------------------------------------------------
def _feature_sql(col):
    return with_ctes(FEATURES_CTE, f"SELECT transaction_id, user_id, event_time, {col} FROM feat")


TXN_COUNT_1H_SQL = _feature_sql("txn_count_1h")
TXN_AMOUNT_AVG_7D_SQL = _feature_sql("txn_amount_avg_7d")
UNIQUE_MERCHANTS_24H_SQL = _feature_sql("unique_merchants_24h")
TIME_SINCE_LAST_TXN_SQL = _feature_sql("time_since_last_txn_sec")
DEVICE_AGE_DAYS_SQL = _feature_sql("device_age_days")
CROSS_BORDER_RATIO_30D_SQL = _feature_sql("cross_border_ratio_30d")
ENRICH_TRANSACTIONS_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, event_time, amount_usd, txn_count_1h, txn_amount_avg_7d, unique_merchants_24h,
       time_since_last_txn_sec, device_age_days, cross_border_ratio_30d FROM feat""")
FIRST_DEVICE_USE_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, device_id,
       CASE WHEN device_id IS NOT NULL THEN device_rank = 1 END AS first_seen,
       is_first_device_txn AS flag,
       CASE WHEN device_id IS NOT NULL AND is_first_device_txn IS NOT NULL
            THEN is_first_device_txn <> (device_rank = 1) END AS mismatch
FROM feat""")
USER_HOME_COUNTRY_SQL = with_ctes(TX_USD_CTE, """
SELECT user_id, arg_min([country_code], (event_time, transaction_id))[1] AS home_country,
       min(event_time) AS first_event_time, count(*) AS txn_total
FROM tx GROUP BY user_id""")
ONLINE_FEATURE_PUBLISH_SQL = with_ctes(FEATURES_CTE, """
SELECT user_id, transaction_id, event_time, txn_count_1h, txn_amount_avg_7d, unique_merchants_24h,
       time_since_last_txn_sec, device_age_days, cross_border_ratio_30d
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, transaction_id DESC) AS rk
      FROM feat) WHERE rk = 1""")
DEDUPE_TRANSACTIONS_SQL = with_ctes(TX_USD_CTE, """
SELECT tx.transaction_id, tx.user_id, tx.event_time, tx.source_partition, tx.source_offset, tx.received_at,
       c.copies, c.records,
       tx.* EXCLUDE (transaction_id, user_id, event_time, source_partition, source_offset, received_at)
FROM tx JOIN (SELECT transaction_id, count(*) AS copies,
                     count(DISTINCT (source_partition, source_offset)) AS records
              FROM payment_events GROUP BY transaction_id) c USING (transaction_id)""")
VALIDATE_TRANSACTIONS_SQL = with_ctes(TX_USD_CTE, """
SELECT transaction_id,
  list_filter([
    CASE WHEN transaction_id IS NULL THEN 'missing:transaction_id' END,
    CASE WHEN user_id IS NULL THEN 'missing:user_id' END,
    CASE WHEN amount IS NULL THEN 'missing:amount' END,
    CASE WHEN currency IS NULL THEN 'missing:currency' END,
    CASE WHEN payment_rail IS NULL THEN 'missing:payment_rail' END,
    CASE WHEN transaction_type IS NULL THEN 'missing:transaction_type' END,
    CASE WHEN device_id IS NULL THEN 'missing:device_id' END,
    CASE WHEN device_type IS NULL THEN 'missing:device_type' END,
    CASE WHEN country_code IS NULL THEN 'missing:country_code' END,
    CASE WHEN account_age_days IS NULL THEN 'missing:account_age_days' END,
    CASE WHEN "timestamp" IS NULL THEN 'missing:timestamp' END,
    CASE WHEN event_time IS NULL THEN 'missing:event_time' END,
    CASE WHEN currency NOT IN ('THB','IDR','PHP','SGD','USD','KHR','MYR','VND') THEN 'bad_enum:currency' END,
    CASE WHEN payment_rail NOT IN ('PROMPTPAY','QRIS','GCASH','PAYMAYA','PAYNOW','KHQR','DUITNOW','CARD',
                                   'BANK_TRANSFER','WALLET_TRANSFER') THEN 'bad_enum:payment_rail' END,
    CASE WHEN transaction_type NOT IN ('PAYMENT','P2P_TRANSFER','MERCHANT_PAYMENT','BILL_PAYMENT','TOP_UP',
                                       'WITHDRAWAL','REMITTANCE','QR_PAYMENT') THEN 'bad_enum:transaction_type' END,
    CASE WHEN device_type NOT IN ('MOBILE_APP','WEB','POS','ATM','API') THEN 'bad_enum:device_type' END
  ], lambda x: x IS NOT NULL) AS violations,
  coalesce(is_first_device_txn, false) AS is_first_device_txn,
  len(violations) = 0 AS is_valid
FROM tx""")
USER_HOURLY_COUNTS_SQL = with_ctes(TX_USD_CTE, """
SELECT user_id, make_timestamp((event_time // 3600000) * 3600000 * 1000) AS window_start, count(*) AS txn_count,
       count(DISTINCT device_id) AS distinct_devices, count(*) > 10 AS over_limit
FROM tx GROUP BY user_id, event_time // 3600000""")
VELOCITY_ALERTS_SQL = with_ctes(TX_USD_CTE, """
SELECT user_id, make_timestamp(h * 3600000 * 1000) AS window_start, make_timestamp((h + 1) * 3600000 * 1000)
       AS window_end, count(*) AS txn_count
FROM (SELECT *, event_time // 3600000 AS h FROM tx) GROUP BY user_id, h HAVING count(*) > 10""")
SCORE_RECORDS_SQL = with_ctes(FEATURES_CTE + """,
c AS (SELECT *, """ + CORE_RULES_SQL + """ FROM feat),
c1 AS (SELECT *, CAST(least(1.0, 0.3 * r_dev::INT + 0.2 * r_acct::INT + 0.1 * r_cb::INT) AS DECIMAL(5,4)) AS fraud_score,
         list_filter([CASE WHEN r_dev THEN 'NEW_DEVICE_HIGH_VALUE' END, CASE WHEN r_acct THEN 'NEW_ACCOUNT_HIGH_VALUE' END,
                      CASE WHEN r_cb THEN 'CROSS_BORDER' END], lambda x: x IS NOT NULL) AS rules_triggered FROM c),
c2 AS (SELECT *, """ + BAND_SQL + """ FROM c1)""", """
SELECT transaction_id, user_id, CAST(fraud_score AS DOUBLE) AS fraud_score, risk_level, decision, rules_triggered,
       {'txn_count_1h': txn_count_1h, 'txn_amount_avg_7d': txn_amount_avg_7d,
        'unique_merchants_24h': unique_merchants_24h,
        'time_since_last_txn_sec': coalesce(time_since_last_txn_sec, -1),
        'device_age_days': device_age_days, 'cross_border_ratio_30d': cross_border_ratio_30d} AS features,
       1780272000000 - event_time AS processing_latency_ms, 'rules-v1' AS model_version,
       CAST(1780272000000 AS BIGINT) AS scored_at
FROM c2""")
SCORE_FEED_UNION_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, user_id, 'score' AS kind, fraud_score, risk_level, decision, rules_triggered FROM core
UNION ALL
SELECT 'velocity:' || user_id || ':' || CAST(h * 3600000 AS VARCHAR), user_id, 'velocity', CAST(0.4 AS DECIMAL(5,4)),
       'MEDIUM', 'CHALLENGE', ['VELOCITY']
FROM (SELECT user_id, event_time // 3600000 AS h FROM tx) GROUP BY user_id, h HAVING count(*) > 10""")
