"""Fixed schemas of the records the jobs read and write."""

from pyspark.sql import types as T

# The 20 fields of a transaction record, as the producer writes them.
TRANSACTION_FIELDS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("payment_rail", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_category_code", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("recipient_id", T.StringType()),
    T.StructField("recipient_country", T.StringType()),
    T.StructField("is_first_device_txn", T.BooleanType()),
    T.StructField("account_age_days", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event_time", T.LongType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_FIELDS.fields]

# Raw topic records as the broker hands them over.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

FEATURES_STRUCT = T.StructType([
    T.StructField("txn_count_1h", T.IntegerType()),
    T.StructField("txn_amount_avg_7d", T.DoubleType()),
    T.StructField("unique_merchants_24h", T.IntegerType()),
    T.StructField("time_since_last_txn_sec", T.LongType()),
    T.StructField("device_age_days", T.IntegerType()),
    T.StructField("cross_border_ratio_30d", T.DoubleType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURES_STRUCT.fields]
# The record sent to the outbound score topic.
SCORE_RECORD_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("fraud_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("rules_triggered", T.ArrayType(T.StringType())),
    T.StructField("features", FEATURES_STRUCT),
    T.StructField("processing_latency_ms", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.LongType()),
])

SNAPSHOT_FEATURE_COLUMNS = [
    "txn_count_1h", "txn_count_24h", "txn_count_7d", "txn_amount_avg_7d",
    "txn_amount_max_30d", "unique_merchants_24h", "unique_devices_30d",
    "cross_border_ratio_30d",
]

SCORE_DECIMAL = T.DecimalType(5, 4)
MONEY_DECIMAL = T.DecimalType(18, 2)
