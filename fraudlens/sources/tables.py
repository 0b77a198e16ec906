"""Reading the Parquet tables the jobs work on.

Every table lives at ``<tables_dir>/<name>.parquet``. Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan, so the
callers select only what they need.
"""

from pyspark.sql import DataFrame, SparkSession

PAYMENT_EVENTS = "payment_events"
PAYMENT_MESSAGES = "payment_messages"
FX_RATES = "fx_rates"
SCORED_TRANSACTIONS = "scored_transactions"
RULE_TRIGGERS = "rule_triggers"
FEATURE_SNAPSHOTS = "feature_snapshots"
FRAUD_LABELS = "fraud_labels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed transaction archive, as landed from the topic (with repeats)."""
    return read_table(spark, tables_dir, PAYMENT_EVENTS)


def payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYMENT_MESSAGES)


def fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FX_RATES).select("currency", "units_per_usd")


def scored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED_TRANSACTIONS)


def rule_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULE_TRIGGERS)


def feature_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEATURE_SNAPSHOTS)


def fraud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRAUD_LABELS)

