"""Proof that every archived transaction was scored once and recorded faithfully."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.dedupe import transactions
from fraudlens.plans.sql_statements import TX_USD_CTE, with_ctes
from fraudlens.session import utc_day
from fraudlens.sources import tables

COMPARED = ["user_id", "amount", "currency", "payment_rail", "country_code"]
DIFFERENCES = ["missing", "rescored", "unknown", "altered", "trigger_gaps"]


def _trigger_gaps(audit: DataFrame, triggers: DataFrame) -> DataFrame:
    # Audited transactions whose rules and trigger rows name different rules.
    named = audit.select("transaction_id", F.explode("rules_triggered").alias("rule_name"), F.lit(1).alias("_side"))
    logged = triggers.select("transaction_id", "rule_name", F.lit(2).alias("_side"))
    sides = (named.unionByName(logged).where(F.col("rule_name").isNotNull())
             .groupBy("transaction_id", "rule_name").agg(F.min("_side").alias("_a"), F.max("_side").alias("_b")))
    return sides.where(F.col("_a") == F.col("_b")).select("transaction_id", F.lit(True).alias("_gap")).distinct()


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Per transaction its day and one flag for each kind of difference.
    tx = transactions(tables.payment_events(spark, tables_dir), COMPARED)
    audit = tables.scored_transactions(spark, tables_dir)
    # Repeated audit rows are folded before the join, so a transaction with very many of them stays small.
    versions = audit.groupBy("transaction_id", *COMPARED, "transaction_time").agg(F.count(F.lit(1)).alias("_n"))
    same = F.col("a.transaction_time").eqNullSafe(F.timestamp_millis("t.event_time"))
    for c in COMPARED:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"t.{c}"))
    both = tx.alias("t").join(versions.alias("a"), F.col("t.transaction_id") == F.col("a.transaction_id"), "full")
    found = (both.groupBy(F.coalesce("t.transaction_id", "a.transaction_id").alias("transaction_id"))
             .agg(F.first("t.transaction_id").isNotNull().alias("archived"),
                  F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
                  F.coalesce(utc_day(F.max("t.event_time")), utc_day(F.unix_millis(F.min("a.transaction_time")))).alias("day"),
                  F.first(F.col("t.currency").isNotNull() & F.col("t.country_code").isNotNull()).alias("_complete"),
                  F.some(~same).alias("_differs")))
    gaps = _trigger_gaps(audit, tables.rule_triggers(spark, tables_dir))
    audited = F.col("_rows") > 0
    return found.join(gaps, "transaction_id", "left").select(
        "transaction_id", "day", "archived",
        (F.col("archived") & F.col("_complete") & ~audited).alias("missing"),
        (F.col("_rows") > 1).alias("rescored"),
        (~F.col("archived") & audited).alias("unknown"),
        (F.col("archived") & audited & F.col("_differs")).alias("altered"),
        (audited & F.coalesce("_gap", F.lit(False))).alias("trigger_gaps"))


def audit_trail_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, archived transactions and those whose audit rows are missing,
    repeated, unknown to the archive, altered or at odds with the trigger log."""
    return reconcile(spark, tables_dir).groupBy("day").agg(*[F.count_if(c).alias(c) for c in ["archived", *DIFFERENCES]])


def run_audit_trail_reconciliation(spark: SparkSession, tables_dir: str, exceptions_path: str) -> None:
    """Write each difference's transactions (day, transaction_id, difference) to a new table."""
    kinds = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in DIFFERENCES]))
    (reconcile(spark, tables_dir).select("day", "transaction_id", F.explode(kinds).alias("difference"))
     .write.mode("errorifexists").parquet(exceptions_path))


AUDIT_TRAIL_RECONCILIATION_SQL = with_ctes(TX_USD_CTE + """,
ids AS (SELECT transaction_id FROM tx UNION SELECT transaction_id FROM scored_transactions),
named AS (
  SELECT transaction_id, coalesce(list_sort(list_distinct(flatten(list(coalesce(rules_triggered, []))))), []) AS names
  FROM scored_transactions GROUP BY transaction_id),
logged AS (SELECT transaction_id, list_sort(list_distinct(list(rule_name))) AS names
           FROM rule_triggers WHERE rule_name IS NOT NULL GROUP BY transaction_id),
marks AS (
  SELECT coalesce(make_timestamp((SELECT t.event_time FROM tx t WHERE t.transaction_id = i.transaction_id) * 1000),
                  (SELECT min(s.transaction_time) FROM scored_transactions s WHERE s.transaction_id = i.transaction_id)
                  )::TIMESTAMP::DATE AS day,
    transaction_id IN (SELECT transaction_id FROM tx) AS archived,
    transaction_id IN (SELECT transaction_id FROM tx WHERE currency IS NOT NULL AND country_code IS NOT NULL)
      AND transaction_id NOT IN (SELECT transaction_id FROM scored_transactions) AS missing,
    transaction_id IN (SELECT transaction_id FROM scored_transactions GROUP BY 1 HAVING count(*) > 1) AS rescored,
    transaction_id NOT IN (SELECT transaction_id FROM tx) AS unknown,
    transaction_id IN (
      SELECT s.transaction_id FROM scored_transactions s JOIN tx t USING (transaction_id)
      WHERE (s.user_id, s.amount, s.currency, s.payment_rail, s.country_code, epoch_us(s.transaction_time))
            IS DISTINCT FROM (t.user_id, t.amount, t.currency, t.payment_rail, t.country_code, t.event_time * 1000))
      AS altered,
    transaction_id IN (SELECT n.transaction_id FROM named n LEFT JOIN logged l USING (transaction_id)
                       WHERE n.names <> coalesce(l.names, [])) AS trigger_gaps
  FROM ids i)""", """
SELECT day, count(*) FILTER (WHERE archived) AS archived, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE rescored) AS rescored, count(*) FILTER (WHERE unknown) AS unknown,
       count(*) FILTER (WHERE altered) AS altered, count(*) FILTER (WHERE trigger_gaps) AS trigger_gaps
FROM marks GROUP BY day""")
