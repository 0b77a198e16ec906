"""Jobs that prepare flagged activity for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.operators import velocity
from fraudlens.operators.components import connected_components
from fraudlens.operators.dedupe import transactions
from fraudlens.operators.labels import latest_labels
from fraudlens.operators.trail import funds_trail
from fraudlens.plans.ingest import LATE_ROWS_SQL, late_rows
from fraudlens.plans.reports import LABELS_CTE
from fraudlens.plans.scoring import extended_scored, load_usd
from fraudlens.plans.sql_statements import FEATURES_CTE, TX_USD_CTE, with_ctes
from fraudlens.session import floor_ms, stage_table
from fraudlens.sources import tables


def fraud_cases(spark: SparkSession, tables_dir: str, gap_ms: int = C.DAY_MS) -> DataFrame:
    """Each user's flagged transactions bundled into cases: a transaction more
    than ``gap_ms`` after the previous one opens a new case.

    Two flagged transactions in one slice of at most ``gap_ms`` never part, so
    slices of up to an hour are summed first and only their sums, one row per
    active user-hour, are put in order per user.
    """
    flagged = extended_scored(spark, tables_dir).where(F.col("decision") != "APPROVE")
    slice_ms = max(1, min(gap_ms, C.HOUR_MS))
    slices = (flagged.groupBy("user_id", floor_ms(F.col("event_time"), slice_ms).alias("_s"))
              .agg(F.min("event_time").alias("_from"), F.max("event_time").alias("_to"),
                   F.count(F.lit(1)).alias("_n"), F.sum("amount_usd").cast("decimal(28,2)").alias("_usd"),
                   F.max("fraud_score").alias("_score"),
                   F.array_distinct(F.flatten(F.collect_set("rules_triggered"))).alias("_rules")))
    in_order = Window.partitionBy("user_id").orderBy("_s")
    opens = F.coalesce(F.col("_from") - F.lag("_to").over(in_order) > F.lit(gap_ms), F.lit(True))
    cases = slices.withColumn("_opens", opens.cast("long")).withColumn("_case", F.sum("_opens").over(in_order))
    return (cases.groupBy("user_id", "_case")
            .agg(F.min("_from").alias("first_time"), F.max("_to").alias("last_time"), F.sum("_n").alias("transactions"),
                 F.sum("_usd").cast("decimal(28,2)").alias("usd_total"), F.max("_score").alias("max_score"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("_rules")))).alias("rules"))
            .drop("_case"))


def stolen_funds_trail(spark: SparkSession, tables_dir: str, window_ms: int = C.DAY_MS) -> DataFrame:
    """Transfers that may carry the money of fraudulent ones, through any number of
    accounts that each pass it on within ``window_ms``: mule accounts and funds to freeze."""
    tx = load_usd(spark, tables_dir, ["recipient_id"]).where(F.col("recipient_id").isNotNull())
    stolen = latest_labels(tables.fraud_labels(spark, tables_dir)).where("is_fraud").select("transaction_id", F.lit(True).alias("stolen"))
    transfers = stage_table(tx.join(stolen, "transaction_id", "left"), "transfers-usd")
    return funds_trail(transfers, window_ms).join(transfers.select("transaction_id", "amount_usd"), "transaction_id").select(
        "transaction_id", "user_id", "recipient_id", "event_time", "amount_usd", "hops")


def account_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts tied together by shared devices or addresses, directly or through
    others, with the confirmed fraud of each account and its ring.

    The accounts of a device or address are linked to the least of them, not to each
    other, so one that very many accounts share costs one link for each."""
    tx = stage_table(transactions(tables.payment_events(spark, tables_dir), ["device_id", "ip_address"]), "account-use")
    shared = F.explode(F.array(F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("value")), F.struct(F.lit("address").alias("kind"), F.col("ip_address").alias("value"))))
    uses = tx.select("user_id", shared.alias("_u")).select("user_id", "_u.*").where("value is not null").distinct()
    heads = uses.groupBy("kind", "value").agg(F.min("user_id").alias("head"), F.max("user_id").alias("last")).where("head < last").drop("last")
    links = uses.join(heads, ["kind", "value"]).where("user_id <> head").select(F.col("user_id").alias("a"), F.col("head").alias("b"))
    rings = connected_components(links).toDF("user_id", "ring_id")
    fraud = latest_labels(tables.fraud_labels(spark, tables_dir)).where("is_fraud").select("transaction_id")
    confirmed = tx.join(fraud, "transaction_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("fraud_transactions"))
    accounts = rings.join(confirmed, "user_id", "left").withColumn("fraud_transactions", F.coalesce("fraud_transactions", F.lit(0)))
    sizes = accounts.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_accounts"), F.count_if(F.col("fraud_transactions") > 0).alias("ring_fraud_accounts"))
    return accounts.join(sizes, "ring_id").select("user_id", "ring_id", "ring_accounts", "fraud_transactions", "ring_fraud_accounts")


def velocity_alert_corrections(spark: SparkSession, tables_dir: str, limit: int = C.VELOCITY_LIMIT) -> DataFrame:
    """Velocity alerts that the live job missed or undercounted, because every
    record of some transactions arrived after their hour had closed."""
    events = tables.payment_events(spark, tables_dir)
    record = ["source_partition", "source_offset"]
    late = late_rows(spark, tables_dir).select("transaction_id", *record, F.lit(True).alias("_late"))
    records = events.join(late.select("transaction_id"), "transaction_id", "left_semi") \
        .select("transaction_id", *record).distinct()
    lost = (records.join(late.select(*record, "_late"), record, "left")
            .groupBy("transaction_id").agg(F.every(F.coalesce("_late", F.lit(False))).alias("_lost")).where("_lost"))
    tx = transactions(events, [])
    missing = (tx.join(lost, "transaction_id", "left_semi")
               .groupBy("user_id", F.timestamp_millis(floor_ms(F.col("event_time"), C.HOUR_MS)).alias("window_start"))
               .agg(F.count(F.lit(1)).alias("_missing")))
    live = F.col("txn_count") - F.col("_missing")
    return (velocity.velocity_alerts(tx, limit).join(missing, ["user_id", "window_start"])
            .select("user_id", "window_start", "txn_count", live.alias("live_count"),
                    F.when(live <= F.lit(limit), "MISSED").otherwise("UNDERCOUNTED").alias("kind")))


FRAUD_CASES_SQL = with_ctes(FEATURES_CTE + """,
flagged AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, transaction_id) AS pause
  FROM extended WHERE decision <> 'APPROVE'),
numbered AS (
  SELECT *, sum(CASE WHEN pause <= 86400000 THEN 0 ELSE 1 END)
            OVER (PARTITION BY user_id ORDER BY event_time, transaction_id) AS case_number FROM flagged)""", """
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS transactions,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS usd_total, max(fraud_score) AS max_score,
       list_sort(list_distinct(flatten(list(rules_triggered)))) AS rules
FROM numbered GROUP BY user_id, case_number""")
VELOCITY_ALERT_CORRECTIONS_SQL = "WITH late AS (" + LATE_ROWS_SQL + """),
lost AS (
  SELECT transaction_id FROM payment_events e
  LEFT JOIN (SELECT source_partition, source_offset, true AS hit FROM late) l USING (source_partition, source_offset)
  GROUP BY transaction_id HAVING bool_and(coalesce(hit, false))),
kept AS (
  SELECT arg_min({'u': user_id, 't': event_time}, (received_at, source_partition, source_offset)) AS k,
         transaction_id IN (SELECT transaction_id FROM lost) AS is_lost
  FROM payment_events GROUP BY transaction_id),
hours AS (
  SELECT k.u AS user_id, k.t // 3600000 AS h, count(*) AS txn_count, count(*) FILTER (WHERE NOT is_lost) AS live_count
  FROM kept GROUP BY ALL HAVING count(*) > 10)
SELECT user_id, make_timestamp(h * 3600000 * 1000) AS window_start, txn_count, live_count,
       CASE WHEN live_count <= 10 THEN 'MISSED' ELSE 'UNDERCOUNTED' END AS kind
FROM hours WHERE live_count < txn_count"""
STOLEN_FUNDS_TRAIL_SQL = "WITH RECURSIVE " + TX_USD_CTE + "," + LABELS_CTE + """,
moves AS (SELECT t.transaction_id, user_id, recipient_id, event_time, amount_usd, coalesce(l.is_fraud, false) AS stolen
          FROM txu t LEFT JOIN lab l USING (transaction_id) WHERE recipient_id IS NOT NULL),
trail AS (
  SELECT transaction_id, recipient_id, event_time, 0 AS hops FROM moves WHERE stolen
  UNION
  SELECT m.transaction_id, m.recipient_id, m.event_time, t.hops + 1
  FROM trail t JOIN moves m ON m.user_id = t.recipient_id AND m.event_time > t.event_time AND m.event_time <= t.event_time + 86400000)
SELECT transaction_id, m.user_id, m.recipient_id, m.event_time, m.amount_usd, CAST(min(hops) AS INTEGER) AS hops
FROM trail JOIN moves m USING (transaction_id) GROUP BY ALL"""
