"""Jobs over the raw topic records and arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.operators import ingest
from fraudlens.operators.dedupe import keep_first
from fraudlens.session import floor_ms, truncate_ts, work_dir
from fraudlens.sources import tables
from fraudlens.sources.messages import file_source, read_stream


def read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records, values only and unchanged, replayed as a stream."""
    out = work_dir(spark, "message-stream")
    records = read_stream(spark, file_source(tables_dir)).select("src_partition", "src_offset", "broker_time", "msg_value")
    (records.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start(f"{out}/records").awaitTermination())
    return spark.read.schema(records.schema).parquet(f"{out}/records")


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records decoded into typed transactions, one row per record."""
    return ingest.valid_transactions(ingest.parse_records(tables.payment_messages(spark, tables_dir)))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that cannot be parsed or lack required fields, with the reason."""
    return ingest.quarantine(ingest.parse_records(tables.payment_messages(spark, tables_dir)))


def throughput_counts(records: DataFrame) -> DataFrame:
    parsed = ingest.parse_records(records)
    return (parsed.withColumn("minute", truncate_ts(F.col("broker_time"), 60_000))
            .groupBy("minute")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.count_if(F.col("is_valid")).alias("valid_count"),
                 F.count_if(~F.col("is_valid")).alias("invalid_count"),
                 F.count_distinct("msg_key").alias("distinct_users")))


def throughput_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records taken from the topic per arrival minute, valid and invalid."""
    return throughput_counts(tables.payment_messages(spark, tables_dir))


def _records(spark, tables_dir, cols):
    ev = tables.payment_events(spark, tables_dir)
    return keep_first(ev, ["source_partition", "source_offset"], ["received_at"], cols)


def future_dated_rows(spark: SparkSession, tables_dir: str, ahead_ms: int = C.WATERMARK_DELAY_MS) -> DataFrame:
    """Records stamped more than ``ahead_ms`` after their arrival."""
    r = _records(spark, tables_dir, ["transaction_id", "event_time", "received_at"])
    lead = (F.col("event_time") - F.unix_millis("received_at")).alias("lead_ms")
    return (r.select("source_partition", "source_offset", "transaction_id", "event_time", "received_at", lead)
            .where(F.col("lead_ms") > F.lit(ahead_ms)))


def late_rows(spark: SparkSession, tables_dir: str, delay_ms: int = C.WATERMARK_DELAY_MS,
              bucket_ms: int = 60_000) -> DataFrame:
    """Records that arrived after the event-time watermark had closed their hour.

    The watermark seen by a record is the greatest event time among records
    that arrived strictly before it, minus the delay. That running maximum is
    computed per arrival bucket (window partitioned by bucket) plus the
    maximum of all earlier buckets (a window over one row per bucket), so no
    step orders the whole archive in one task.
    """
    r = _records(spark, tables_dir, ["transaction_id", "user_id", "event_time", "received_at"])
    r = r.withColumn("_arr", F.unix_micros("received_at")).withColumn(
        "_b", F.floor(F.col("_arr") / F.lit(bucket_ms * 1000)).cast("long"))
    w_in = Window.partitionBy("_b").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    within = r.withColumn("_m_in", F.max("event_time").over(w_in))
    buckets = r.groupBy("_b").agg(F.max("event_time").alias("_bm"))
    buckets = buckets.select("_b", F.max("_bm").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_m_before"))
    j = within.join(buckets, "_b", "left")
    m = F.greatest(F.col("_m_in"), F.col("_m_before"))
    wm = (m - F.lit(delay_ms)).alias("watermark_ms")
    window_end = floor_ms(F.col("event_time"), C.HOUR_MS) + F.lit(C.HOUR_MS)
    return (j.select("source_partition", "source_offset", "transaction_id", "user_id", "event_time",
                     "received_at", wm)
            .where(window_end <= F.col("watermark_ms")))


# --------------------------------------------------------------------------
# The same results stated as plain SQL, for checking the jobs above.
# --------------------------------------------------------------------------
_TX_FIELDS = ("transaction_id, user_id, amount, currency, payment_rail, transaction_type, merchant_id, "
              "merchant_category_code, device_id, device_type, ip_address, latitude, longitude, country_code, "
              "recipient_id, recipient_country, is_first_device_txn, account_age_days, \"timestamp\", event_time")
_STR = ["transaction_id", "user_id", "currency", "payment_rail", "transaction_type", "merchant_id",
        "merchant_category_code", "device_id", "device_type", "ip_address", "country_code", "recipient_id",
        "recipient_country"]
_NUM = ["amount", "latitude", "longitude"]
_INT = ["account_age_days", "timestamp", "event_time"]
_TYPE_OK = " AND ".join(
    [f"coalesce(json_type(msg_value, '$.\"{f}\"') IN ('VARCHAR', 'NULL'), true)" for f in _STR]
    + [f"coalesce(json_type(msg_value, '$.\"{f}\"') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)" for f in _NUM]
    + [f"coalesce(json_type(msg_value, '$.\"{f}\"') IN ('UBIGINT', 'BIGINT', 'NULL'), true)" for f in _INT]
    + ["coalesce(json_type(msg_value, '$.is_first_device_txn') IN ('BOOLEAN', 'NULL'), true)"])
PARSED_MESSAGES_CTE = f"""
m AS (
  SELECT *, CASE WHEN coalesce(json_valid(msg_value), false) THEN json_type(msg_value) = 'OBJECT' ELSE false END
         AS is_object
  FROM payment_messages
), typed AS (
  SELECT *, CASE WHEN is_object THEN {_TYPE_OK} ELSE false END AS well_typed FROM m
), p AS (
  SELECT src_partition, src_offset, broker_time, msg_key, msg_value, well_typed,
    CASE WHEN well_typed THEN msg_value ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN well_typed THEN msg_value ->> '$.user_id' END AS user_id,
    CASE WHEN well_typed THEN CAST(CAST(msg_value ->> '$.amount' AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN well_typed THEN msg_value ->> '$.currency' END AS currency,
    CASE WHEN well_typed THEN msg_value ->> '$.payment_rail' END AS payment_rail,
    CASE WHEN well_typed THEN msg_value ->> '$.transaction_type' END AS transaction_type,
    CASE WHEN well_typed THEN msg_value ->> '$.merchant_id' END AS merchant_id,
    CASE WHEN well_typed THEN msg_value ->> '$.merchant_category_code' END AS merchant_category_code,
    CASE WHEN well_typed THEN msg_value ->> '$.device_id' END AS device_id,
    CASE WHEN well_typed THEN msg_value ->> '$.device_type' END AS device_type,
    CASE WHEN well_typed THEN msg_value ->> '$.ip_address' END AS ip_address,
    CASE WHEN well_typed THEN CAST(msg_value ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN well_typed THEN CAST(msg_value ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN well_typed THEN msg_value ->> '$.country_code' END AS country_code,
    CASE WHEN well_typed THEN msg_value ->> '$.recipient_id' END AS recipient_id,
    CASE WHEN well_typed THEN msg_value ->> '$.recipient_country' END AS recipient_country,
    CASE WHEN well_typed THEN CAST(msg_value ->> '$.is_first_device_txn' AS BOOLEAN) END AS is_first_device_txn,
    CASE WHEN well_typed THEN CAST(msg_value ->> '$.account_age_days' AS INTEGER) END AS account_age_days,
    CASE WHEN well_typed THEN CAST(msg_value ->> '$.timestamp' AS BIGINT) END AS "timestamp",
    CASE WHEN well_typed THEN CAST(msg_value ->> '$.event_time' AS BIGINT) END AS event_time
  FROM typed
), v AS (
  SELECT *, CASE WHEN NOT well_typed THEN 'unparseable'
                 WHEN transaction_id IS NULL OR user_id IS NULL OR amount IS NULL OR event_time IS NULL
                 THEN 'missing_required' END AS reason
  FROM p
)"""
PARSE_MESSAGES_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT src_partition, src_offset, {_TX_FIELDS} FROM v WHERE reason IS NULL"""
MESSAGE_QUARANTINE_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT src_partition, src_offset, broker_time, msg_value AS raw_value, reason FROM v WHERE reason IS NOT NULL"""
THROUGHPUT_COUNTERS_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT date_trunc('minute', broker_time AT TIME ZONE 'UTC') AS minute, count(*) AS record_count,
       count(*) FILTER (WHERE reason IS NULL) AS valid_count, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_count,
       count(DISTINCT msg_key) AS distinct_users
FROM v GROUP BY 1"""
READ_MESSAGE_STREAM_SQL = "SELECT src_partition, src_offset, broker_time, msg_value FROM payment_messages"
_RECORDS_CTE = """
rec AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_partition, source_offset
                                                    ORDER BY received_at) AS rn FROM payment_events) WHERE rn = 1)"""
FUTURE_DATED_ROWS_SQL = "WITH " + _RECORDS_CTE + """
SELECT source_partition, source_offset, transaction_id, event_time, received_at,
       event_time - epoch_us(received_at) // 1000 AS lead_ms
FROM rec WHERE event_time - epoch_us(received_at) // 1000 > 5000"""
LATE_ROWS_SQL = "WITH " + _RECORDS_CTE + """,
w AS (SELECT *, max(event_time) OVER (ORDER BY epoch_us(received_at)
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
      FROM rec)
SELECT source_partition, source_offset, transaction_id, user_id, event_time, received_at, watermark_ms
FROM w WHERE (event_time // 3600000) * 3600000 + 3600000 <= watermark_ms"""
