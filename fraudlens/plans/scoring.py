"""Batch scoring jobs over the transaction archive.

Each job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.scoring import core_rules
from fraudlens.operators import features as feat
from fraudlens.operators.dedupe import transactions
from fraudlens.operators.scoring import SCORE_COLUMNS, score_core, score_extended, usd_transactions
from fraudlens.plans.sql_statements import CORE_CTE, FEATURES_CTE, TX_USD_CTE, with_ctes
from fraudlens.session import stage_table
from fraudlens.sources import tables

RULE_INPUTS = ["is_first_device_txn", "account_age_days", "country_code", "recipient_country"]
# Archive columns each family of jobs reads (plus transaction_id, user_id and event_time).
CORE_INPUTS = ["amount", "currency", *RULE_INPUTS]
ENRICH_INPUTS = [*CORE_INPUTS, "merchant_id", "device_id"]


def load_usd(spark: SparkSession, tables_dir: str, columns=CORE_INPUTS) -> DataFrame:
    # Deduplicated transactions with ``amount_usd``, carrying ``columns``.
    return usd_transactions(tables.payment_events(spark, tables_dir), tables.fx_rates(spark, tables_dir), columns)


def load_for(spark: SparkSession, tables_dir: str, need, keep=()) -> DataFrame:
    # Deduplicated transactions with just the columns that the outputs in ``need`` are computed from.
    columns = list(dict.fromkeys([*feat.inputs_of(need), *keep]))
    if "amount_usd" in columns:
        return load_usd(spark, tables_dir, [c for c in columns if c != "amount_usd"])
    return transactions(tables.payment_events(spark, tables_dir), columns)


def core_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived transaction scored with the three core rules."""
    return score_core(load_usd(spark, tables_dir)).select(*SCORE_COLUMNS)


def high_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core-scored transactions rated HIGH or CRITICAL."""
    return (score_core(load_usd(spark, tables_dir))
            .where(F.col("risk_level").isin(*C.HIGH_RISK_LEVELS))
            .select("transaction_id", "fraud_score", "rules_triggered"))


def labelled_users(spark: SparkSession, tables_dir: str, tx: DataFrame) -> DataFrame:
    # The transactions of users with a labelled one: features and rules look at one user's history only, so jobs
    # over labelled transactions need no others.
    tx = stage_table(tx, "archive")
    labelled = tx.join(tables.fraud_labels(spark, tables_dir), "transaction_id", "left_semi")
    return tx.join(labelled.select("user_id").distinct(), "user_id", "left_semi")


def extended_flags(spark: SparkSession, tables_dir: str, need=feat.HISTORY_FLAGS, keep=(), labelled=False) -> DataFrame:
    tx = load_usd(spark, tables_dir, ENRICH_INPUTS + list(keep))
    if labelled:
        tx = labelled_users(spark, tables_dir, tx)
    return feat.enrich(tx, need=need, keep=list(dict.fromkeys(RULE_INPUTS + list(keep))))


def extended_scored(spark: SparkSession, tables_dir: str, keep=(), extra_need=(), labelled=False) -> DataFrame:
    # Extended scores with extra columns kept, for the reports built on them.
    flags = extended_flags(spark, tables_dir, need=set(feat.HISTORY_FLAGS) | set(extra_need), keep=keep,
                           labelled=labelled)
    return score_extended(flags)


def extended_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core rules plus velocity, amount anomaly, two countries, small-then-large
    and account takeover."""
    return extended_scored(spark, tables_dir).select(*SCORE_COLUMNS)


def enriched_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its six features and its extended score."""
    return extended_scored(spark, tables_dir, extra_need=feat.SIX_FEATURES).select(
        *SCORE_COLUMNS, *feat.SIX_FEATURES)


def _rule_flag(spark, tables_dir, name, fired):
    return load_usd(spark, tables_dir).select("transaction_id", "user_id", "event_time", fired.alias(name))


def history_output(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # One feature or history flag per transaction, reading only its own inputs.
    out = feat.enrich(load_for(spark, tables_dir, {name}), need={name})
    return out.select("transaction_id", "user_id", "event_time", name)


def new_device_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: a producer-flagged first-device transaction above 200 USD."""
    return _rule_flag(spark, tables_dir, "new_device_high_value", core_rules()[0].fired())


def new_account_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: an account younger than 7 days paying more than 100 USD."""
    return _rule_flag(spark, tables_dir, "new_account_high_value", core_rules()[1].fired())


def cross_border_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: a recipient country that differs from the sender's."""
    tx = transactions(tables.payment_events(spark, tables_dir), ["country_code", "recipient_country"])
    return tx.select("transaction_id", "user_id", "event_time", core_rules()[2].fired().alias("cross_border"))


def amount_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: USD above 3 x the user's mean over the previous 7 days."""
    return history_output(spark, tables_dir, "amount_anomaly")


def geo_impossible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: two or more countries among the user's last 30 minutes."""
    return history_output(spark, tables_dir, "geo_impossible")


def small_then_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: above 500 USD within 5 minutes after one under 10 USD."""
    return history_output(spark, tables_dir, "small_then_large")


def account_takeover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: first device, at least 500 USD, away from the home country."""
    return history_output(spark, tables_dir, "account_takeover")


def usd_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's amount in US dollars."""
    return load_usd(spark, tables_dir, []).select("transaction_id", "currency", "amount", "amount_usd")


# --------------------------------------------------------------------------
# The same results stated as plain SQL, for checking the jobs above.
# --------------------------------------------------------------------------

CORE_SCORES_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, user_id, fraud_score, risk_level, decision, rules_triggered FROM core""")
HIGH_RISK_SCORES_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, fraud_score, rules_triggered FROM core WHERE risk_level IN ('HIGH', 'CRITICAL')""")
EXTENDED_SCORES_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, fraud_score, risk_level, decision, rules_triggered FROM extended""")
ENRICHED_SCORES_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, fraud_score, risk_level, decision, rules_triggered, txn_count_1h,
       txn_amount_avg_7d, unique_merchants_24h, time_since_last_txn_sec, device_age_days, cross_border_ratio_30d
FROM extended""")
NEW_DEVICE_HIGH_VALUE_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, user_id, event_time, r_dev AS new_device_high_value FROM core""")
NEW_ACCOUNT_HIGH_VALUE_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, user_id, event_time, r_acct AS new_account_high_value FROM core""")
CROSS_BORDER_FLAG_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, user_id, event_time, r_cb AS cross_border FROM core""")
AMOUNT_ANOMALY_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, event_time, amount_anomaly FROM flags""")
GEO_IMPOSSIBLE_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, event_time, geo_impossible FROM flags""")
SMALL_THEN_LARGE_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, event_time, small_then_large FROM flags""")
ACCOUNT_TAKEOVER_SQL = with_ctes(FEATURES_CTE, """
SELECT transaction_id, user_id, event_time, account_takeover FROM flags""")
USD_AMOUNTS_SQL = with_ctes(TX_USD_CTE, """
SELECT transaction_id, currency, amount, amount_usd FROM txu""")
