"""Reports over extended scores, labels and the archive: detection quality,
segment impact, per-user profiles and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.scoring import cross_border
from fraudlens.functions.stats import mean_double
from fraudlens.operators.dedupe import transactions
from fraudlens.operators.labels import latest_labels as resolve_labels
from fraudlens.operators.ranks import nearest_ranks
from fraudlens.plans.sql_statements import FEATURES_CTE, TX_USD_CTE, with_ctes
from fraudlens.plans.scoring import extended_scored, load_usd
from fraudlens.session import stage_table, utc_day
from fraudlens.sources import tables

ALL_RULES = sorted(list(C.CORE_RULE_WEIGHTS) + list(C.HISTORY_RULE_WEIGHTS))


def latest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled transaction's current outcome, with how many reports it had."""
    return resolve_labels(tables.fraud_labels(spark, tables_dir))


def _labelled_scores(spark, tables_dir, keep=()):
    scores = extended_scored(spark, tables_dir, keep=keep, labelled=True)
    labels = resolve_labels(tables.fraud_labels(spark, tables_dir)).select(
        "transaction_id", "is_fraud", "fraud_scenario")
    return scores.join(labels, "transaction_id")


def detection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rate per fraud scenario and overall against the 80% target,
    and the false-positive rate on legitimate labels (extended decisions)."""
    s = _labelled_scores(spark, tables_dir)
    segments = F.when(F.col("is_fraud"), F.array(F.coalesce("fraud_scenario", F.lit("UNSPECIFIED")),
                                                 F.lit("ALL_FRAUD"))).otherwise(F.array(F.lit("LEGITIMATE")))
    agg = (s.select(F.explode(segments).alias("segment"), (F.col("decision") != "APPROVE").alias("_flag"))
           .groupBy("segment").agg(F.count(F.lit(1)).alias("labelled"), F.count_if("_flag").alias("flagged")))
    rate = F.col("flagged").cast("double") / F.col("labelled").cast("double")
    return agg.select("segment", "labelled", "flagged", rate.alias("rate"),
                      F.when(F.col("segment") != "LEGITIMATE", rate >= F.lit(0.8)).alias("meets_target"))


def thin_file_impact(spark: SparkSession, tables_dir: str, thin_days: int = 30) -> DataFrame:
    """Decision shares for young (thin-file) versus established accounts."""
    s = extended_scored(spark, tables_dir)
    seg = F.when(F.col("account_age_days") < F.lit(thin_days), "thin").otherwise("established")
    counts = (s.withColumn("segment", seg).groupBy("segment", "decision")
              .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("users")))
    total = F.sum("transactions").over(Window.partitionBy("segment"))
    return counts.select("segment", "decision", "transactions",
                         (F.col("transactions").cast("double") / total.cast("double")).alias("share"), "users")


def user_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: volume, flagged transactions, highest score, rules that fired
    and the time of the last flagged transaction."""
    s = extended_scored(spark, tables_dir).withColumn("_flag", F.col("decision") != "APPROVE")
    fired = [F.max(F.array_contains("rules_triggered", r)).alias(f"_r{i}") for i, r in enumerate(ALL_RULES)]
    agg = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("_flag").alias("flagged"),
        F.max("fraud_score").alias("max_score"),
        F.max(F.when(F.col("_flag"), F.col("event_time"))).alias("last_flagged_time"), *fired)
    rules = F.array_compact(F.array(*[F.when(F.col(f"_r{i}"), F.lit(r)) for i, r in enumerate(ALL_RULES)]))
    return agg.select("user_id", "transactions", "flagged", "max_score",
                      rules.cast("array<string>").alias("rules"), "last_flagged_time")


def daily_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rail and extended rule: transactions it fired on and their users."""
    s = extended_scored(spark, tables_dir, keep=["payment_rail"])
    return (s.select(utc_day(F.col("event_time")).alias("day"), "payment_rail", "user_id",
                     F.explode("rules_triggered").alias("rule_name"))
            .groupBy("day", "payment_rail", "rule_name")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")))


def rail_country_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rail and country: volume, dollars, high-risk and declined
    counts and mean extended score."""
    s = extended_scored(spark, tables_dir, keep=["payment_rail"])
    return (s.withColumn("day", utc_day(F.col("event_time")))
            .groupBy("day", "payment_rail", "country_code")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount_usd").cast("decimal(28,2)").alias("usd_total"),
                 F.count_if(F.col("risk_level").isin(*C.HIGH_RISK_LEVELS)).alias("high_risk"),
                 F.count_if(F.col("decision") == "DECLINE").alias("declined"),
                 mean_double(F.col("fraud_score")).alias("avg_score")))


def corridor_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cross-border corridors: transactions, dollars and users per
    sender and recipient country."""
    tx = load_usd(spark, tables_dir, ["country_code", "recipient_country"])
    return (tx.where(cross_border(F.col("country_code"), F.col("recipient_country")))
            .withColumn("day", utc_day(F.col("event_time")))
            .groupBy("day", "country_code", "recipient_country")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount_usd").cast("decimal(28,2)").alias("usd_total"),
                 F.count_distinct("user_id").alias("users")))


def score_cutoff_for_target(spark: SparkSession, tables_dir: str, target: float = 0.8) -> DataFrame:
    """The highest extended-score cutoff that still catches ``target`` of the
    labelled fraud, with its recall, false-positive rate and flagged share.

    Scores take few distinct values (sums of fixed rule weights), so the
    per-score counts are a small table; the suffix sums over it run in one
    small window.
    """
    scores = extended_scored(spark, tables_dir).select("transaction_id", "fraud_score")
    labels = resolve_labels(tables.fraud_labels(spark, tables_dir)).select("transaction_id", "is_fraud")
    j = scores.join(labels, "transaction_id", "left")
    per_score = j.groupBy("fraud_score").agg(
        F.count_if(F.col("is_fraud") == F.lit(True)).alias("_f"),
        F.count_if(F.col("is_fraud") == F.lit(False)).alias("_l"),
        F.count(F.lit(1)).alias("_a"))
    down = Window.orderBy(F.col("fraud_score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(F.lit(1))
    c = per_score.select(
        "fraud_score", "_f",
        F.sum("_f").over(down).alias("_fge"), F.sum("_l").over(down).alias("_lge"), F.sum("_a").over(down).alias("_age"),
        F.sum("_f").over(every).alias("_ft"), F.sum("_l").over(every).alias("_lt"), F.sum("_a").over(every).alias("_at"))
    ok = c.where((F.col("_f") > 0) & (F.col("_fge") >= F.lit(target) * F.col("_ft")))
    best = ok.withColumn("_rk", F.row_number().over(Window.orderBy(F.col("fraud_score").desc()))).where("_rk = 1")
    return best.select(
        F.col("fraud_score").alias("cutoff"),
        (F.col("_fge") / F.col("_ft")).cast("double").alias("recall"),
        F.when(F.col("_lt") > 0, F.col("_lge") / F.col("_lt")).cast("double").alias("false_positive_rate"),
        (F.col("_age") / F.col("_at")).cast("double").alias("flagged_share"))


def approx_distinct_users_per_rail_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily active users per payment rail, from mergeable sketches.

    A sketch lists the users of a small group one by one and turns to 2^14
    registers only for a large one (relative error about 0.8%).
    """
    tx = transactions(tables.payment_events(spark, tables_dir), ["payment_rail"])
    return (tx.withColumn("day", utc_day(F.col("event_time")))
            .groupBy("day", "payment_rail")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)), F.lit(0)).alias("users_approx")))


def approx_usd_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 USD amounts per payment rail."""
    tx = load_usd(spark, tables_dir, ["payment_rail"])
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], 10000)
    return (tx.groupBy("payment_rail").agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("payment_rail", "transactions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# --------------------------------------------------------------------------
# The same results stated as plain SQL, for checking the jobs above.
# --------------------------------------------------------------------------
LABELS_CTE = """
lab AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC,
                                                    is_fraud DESC, fraud_scenario ASC NULLS FIRST) AS rk,
                              count(*) OVER (PARTITION BY transaction_id) AS reports
                       FROM fraud_labels) WHERE rk = 1)"""
LATEST_LABELS_SQL = "WITH " + LABELS_CTE + """
SELECT transaction_id, is_fraud, label_source, fraud_scenario, reported_at, reports FROM lab"""
DETECTION_REPORT_SQL = with_ctes(FEATURES_CTE + "," + LABELS_CTE + """,
ls AS (SELECT e.decision <> 'APPROVE' AS flag, l.is_fraud, l.fraud_scenario FROM extended e JOIN lab l USING (transaction_id)),
seg AS (SELECT coalesce(fraud_scenario, 'UNSPECIFIED') AS segment, flag FROM ls WHERE is_fraud
        UNION ALL SELECT 'ALL_FRAUD', flag FROM ls WHERE is_fraud
        UNION ALL SELECT 'LEGITIMATE', flag FROM ls WHERE NOT is_fraud)""", """
SELECT segment, count(*) AS labelled, count(*) FILTER (WHERE flag) AS flagged,
       (count(*) FILTER (WHERE flag)) / count(*) AS rate,
       CASE WHEN segment <> 'LEGITIMATE' THEN (count(*) FILTER (WHERE flag)) / count(*) >= 0.8 END AS meets_target
FROM seg GROUP BY segment""")
THIN_FILE_IMPACT_SQL = with_ctes(FEATURES_CTE, """
SELECT segment, decision, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share, count(DISTINCT user_id) AS users
FROM (SELECT *, CASE WHEN account_age_days < 30 THEN 'thin' ELSE 'established' END AS segment FROM extended)
GROUP BY segment, decision""")
USER_RISK_PROFILE_SQL = with_ctes(FEATURES_CTE, """
SELECT user_id, count(*) AS transactions, count(*) FILTER (WHERE decision <> 'APPROVE') AS flagged,
       max(fraud_score) AS max_score,
       coalesce(list_sort(list_distinct(flatten(list(rules_triggered)))), []) AS rules,
       max(event_time) FILTER (WHERE decision <> 'APPROVE') AS last_flagged_time
FROM extended GROUP BY user_id""")
DAILY_RULE_HITS_SQL = with_ctes(FEATURES_CTE, """
SELECT CAST(make_timestamp(e.event_time * 1000) AS DATE) AS day, t.payment_rail, r.rule_name, count(*) AS hits,
       count(DISTINCT e.user_id) AS users
FROM extended e JOIN tx t USING (transaction_id), unnest(e.rules_triggered) AS r(rule_name)
GROUP BY 1, 2, 3""")
RAIL_COUNTRY_DAILY_SUMMARY_SQL = with_ctes(FEATURES_CTE, """
SELECT CAST(make_timestamp(e.event_time * 1000) AS DATE) AS day, t.payment_rail, e.country_code, count(*) AS transactions,
       CAST(sum(e.amount_usd) AS DECIMAL(28,2)) AS usd_total,
       count(*) FILTER (WHERE e.risk_level IN ('HIGH','CRITICAL')) AS high_risk,
       count(*) FILTER (WHERE e.decision = 'DECLINE') AS declined, avg(CAST(e.fraud_score AS DOUBLE)) AS avg_score
FROM extended e JOIN tx t USING (transaction_id) GROUP BY 1, 2, 3""")
CORRIDOR_VOLUME_SQL = with_ctes(TX_USD_CTE, """
SELECT CAST(make_timestamp(event_time * 1000) AS DATE) AS day, country_code, recipient_country, count(*) AS transactions,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS usd_total, count(DISTINCT user_id) AS users
FROM txu WHERE recipient_country IS NOT NULL AND (country_code IS NULL OR recipient_country <> country_code)
GROUP BY 1, 2, 3""")
SCORE_CUTOFF_FOR_TARGET_SQL = with_ctes(FEATURES_CTE + "," + LABELS_CTE + """,
s AS (SELECT e.fraud_score, l.is_fraud FROM extended e LEFT JOIN lab l USING (transaction_id)),
cand AS (SELECT DISTINCT fraud_score AS c FROM s WHERE is_fraud),
ok AS (SELECT c, (SELECT count(*) FROM s WHERE is_fraud AND fraud_score >= c) AS fge,
              (SELECT count(*) FROM s WHERE is_fraud) AS ft FROM cand)""", """
SELECT c AS cutoff, fge / ft AS recall,
       (SELECT CASE WHEN count(*) FILTER (WHERE NOT is_fraud) > 0
                    THEN (count(*) FILTER (WHERE NOT is_fraud AND fraud_score >= c)) / (count(*) FILTER (WHERE NOT is_fraud))
               END FROM s) AS false_positive_rate,
       (SELECT (count(*) FILTER (WHERE fraud_score >= c)) / count(*) FROM s) AS flagged_share
FROM ok WHERE fge >= 0.8 * ft ORDER BY c DESC LIMIT 1""")


def rule_precision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extended rule: transactions it fired on, how many of them carry a
    label, how many are labelled fraud, and the precision among labelled ones."""
    scores = extended_scored(spark, tables_dir).select("transaction_id", "rules_triggered")
    labels = resolve_labels(tables.fraud_labels(spark, tables_dir)).select("transaction_id", "is_fraud")
    fired = scores.select("transaction_id", F.explode("rules_triggered").alias("rule_name"))
    j = fired.join(labels, "transaction_id", "left")
    agg = j.groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("fired"), F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud") == F.lit(True)).alias("fraud"))
    return agg.select("rule_name", "fired", "labelled", "fraud",
                      F.when(F.col("labelled") > 0, F.col("fraud") / F.col("labelled")).cast("double")
                      .alias("precision"))


def label_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label source and scenario, how long after the transaction reports
    arrive (every report counted): count, median, p90 (nearest-rank) and
    maximum, in hours."""
    tx = transactions(tables.payment_events(spark, tables_dir), [])
    reports = tables.fraud_labels(spark, tables_dir).join(tx.select("transaction_id", "event_time"), "transaction_id")
    delay_ms = F.unix_millis("reported_at") - F.col("event_time")
    by = ["label_source", "fraud_scenario"]
    delays = stage_table(reports.select("label_source", F.coalesce("fraud_scenario", F.lit("NONE")).alias("fraud_scenario"), delay_ms.alias("_d")), "label-delays")
    ranks = nearest_ranks(delays, by, "_d", {"_p50": 50, "_p90": 90}, C.HOUR_MS)
    agg = delays.groupBy(*by).agg(F.count(F.lit(1)).alias("reports"), F.max("_d").alias("_max")).join(ranks, by)
    hours = F.lit(float(C.HOUR_MS))
    return agg.select("label_source", "fraud_scenario", "reports", (F.col("_p50") / hours).alias("median_delay_hours"),
                      (F.col("_p90") / hours).alias("p90_delay_hours"), (F.col("_max") / hours).alias("max_delay_hours"))


RULE_PRECISION_REPORT_SQL = with_ctes(FEATURES_CTE + "," + LABELS_CTE, """
SELECT r.rule_name, count(*) AS fired, count(l.is_fraud) AS labelled, count(*) FILTER (WHERE l.is_fraud) AS fraud,
       CASE WHEN count(l.is_fraud) > 0 THEN (count(*) FILTER (WHERE l.is_fraud)) / count(l.is_fraud) END AS precision
FROM (SELECT transaction_id, unnest(rules_triggered) AS rule_name FROM extended) r
LEFT JOIN lab l USING (transaction_id)
GROUP BY r.rule_name""")
LABEL_LATENCY_REPORT_SQL = with_ctes(TX_USD_CTE, """
SELECT f.label_source, coalesce(f.fraud_scenario, 'NONE') AS fraud_scenario, count(*) AS reports,
       quantile_disc(epoch_us(f.reported_at) // 1000 - t.event_time, 0.5) / 3600000.0 AS median_delay_hours,
       quantile_disc(epoch_us(f.reported_at) // 1000 - t.event_time, 0.9) / 3600000.0 AS p90_delay_hours,
       max(epoch_us(f.reported_at) // 1000 - t.event_time) / 3600000.0 AS max_delay_hours
FROM fraud_labels f JOIN tx t USING (transaction_id) GROUP BY 1, 2""")


def merchant_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and day: transactions, users, dollars, extended-rule flags
    (decision not APPROVE), labelled and fraud-labelled transactions."""
    s = extended_scored(spark, tables_dir, keep=["merchant_id"]).where(F.col("merchant_id").isNotNull())
    labels = resolve_labels(tables.fraud_labels(spark, tables_dir)).select("transaction_id", "is_fraud")
    j = s.join(labels, "transaction_id", "left")
    agg = (j.withColumn("day", utc_day(F.col("event_time")))
           .groupBy("merchant_id", "day")
           .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("users"),
                F.sum("amount_usd").cast("decimal(28,2)").alias("usd_total"),
                F.count_if(F.col("decision") != "APPROVE").alias("flagged"),
                F.count("is_fraud").alias("labelled"),
                F.count_if(F.col("is_fraud") == F.lit(True)).alias("fraud")))
    return agg.withColumn("flagged_share", (F.col("flagged") / F.col("transactions")).cast("double"))


def shared_device_report(spark: SparkSession, tables_dir: str, min_users: int = 2) -> DataFrame:
    """Device fingerprints used by at least ``min_users`` users: users,
    transactions, dollars, first and last use, and how many of its
    transactions the extended rules flagged."""
    s = extended_scored(spark, tables_dir, keep=["device_id"]).where(F.col("device_id").isNotNull())
    return (s.groupBy("device_id")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount_usd").cast("decimal(28,2)").alias("usd_total"),
                 F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"),
                 F.count_if(F.col("decision") != "APPROVE").alias("flagged"))
            .where(F.col("users") >= F.lit(min_users)))


MERCHANT_RISK_SUMMARY_SQL = with_ctes(FEATURES_CTE + "," + LABELS_CTE, """
SELECT e.merchant_id, CAST(make_timestamp(e.event_time * 1000) AS DATE) AS day, count(*) AS transactions,
       count(DISTINCT e.user_id) AS users, CAST(sum(e.amount_usd) AS DECIMAL(28,2)) AS usd_total,
       count(*) FILTER (WHERE e.decision <> 'APPROVE') AS flagged, count(l.is_fraud) AS labelled,
       count(*) FILTER (WHERE l.is_fraud) AS fraud,
       (count(*) FILTER (WHERE e.decision <> 'APPROVE')) / count(*) AS flagged_share
FROM extended e LEFT JOIN lab l USING (transaction_id) WHERE e.merchant_id IS NOT NULL GROUP BY 1, 2""")
SHARED_DEVICE_REPORT_SQL = with_ctes(FEATURES_CTE, """
SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS transactions,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS usd_total, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, count(*) FILTER (WHERE decision <> 'APPROVE') AS flagged
FROM extended WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT user_id) >= 2""")


def rule_set_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fraud scenario, all fraud and legitimate labels: how many labelled
    transactions each rule set flags (decision not APPROVE), core rules
    against extended rules, to show what the history rules add."""
    from fraudlens.functions.scoring import core_rules, decision, score_columns
    flags = extended_scored(spark, tables_dir, labelled=True).withColumn(
        "_core_decision", decision(score_columns(core_rules())["fraud_score"]))
    labels = resolve_labels(tables.fraud_labels(spark, tables_dir)).select(
        "transaction_id", "is_fraud", "fraud_scenario")
    s = flags.join(labels, "transaction_id")
    segments = F.when(F.col("is_fraud"), F.array(F.coalesce("fraud_scenario", F.lit("UNSPECIFIED")),
                                                 F.lit("ALL_FRAUD"))).otherwise(F.array(F.lit("LEGITIMATE")))
    agg = (s.select(F.explode(segments).alias("segment"), (F.col("_core_decision") != "APPROVE").alias("_c"),
                    (F.col("decision") != "APPROVE").alias("_e"))
           .groupBy("segment")
           .agg(F.count(F.lit(1)).alias("labelled"), F.count_if("_c").alias("flagged_core"),
                F.count_if("_e").alias("flagged_extended")))
    n = F.col("labelled").cast("double")
    return agg.select("segment", "labelled", "flagged_core", "flagged_extended",
                      (F.col("flagged_core") / n).alias("rate_core"),
                      (F.col("flagged_extended") / n).alias("rate_extended"))


RULE_SET_COMPARISON_SQL = with_ctes(FEATURES_CTE + "," + LABELS_CTE + """,
ls AS (
  SELECT CASE WHEN least(1.0, 0.3 * r_dev::INT + 0.2 * r_acct::INT + 0.1 * r_cb::INT) < 0.25 THEN false ELSE true END
           AS fc,
         e.decision <> 'APPROVE' AS fe, l.is_fraud, l.fraud_scenario
  FROM extended e JOIN lab l USING (transaction_id)),
seg AS (SELECT coalesce(fraud_scenario, 'UNSPECIFIED') AS segment, fc, fe FROM ls WHERE is_fraud
        UNION ALL SELECT 'ALL_FRAUD', fc, fe FROM ls WHERE is_fraud
        UNION ALL SELECT 'LEGITIMATE', fc, fe FROM ls WHERE NOT is_fraud)""", """
SELECT segment, count(*) AS labelled, count(*) FILTER (WHERE fc) AS flagged_core,
       count(*) FILTER (WHERE fe) AS flagged_extended,
       (count(*) FILTER (WHERE fc)) / count(*) AS rate_core, (count(*) FILTER (WHERE fe)) / count(*) AS rate_extended
FROM seg GROUP BY segment""")
