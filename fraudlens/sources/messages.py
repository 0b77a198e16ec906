"""Reading transaction topic records as a stream (or a batch).

Records carry ``src_partition``, ``src_offset``, ``broker_time``, ``msg_key``
and ``msg_value``. From Kafka the broker, topic and starting position come
from configuration; the live job starts at the latest offset. A directory of
Parquet or JSON files with the same columns serves backfills and tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.schemas import MESSAGE_SCHEMA


@dataclass
class MessageSource:
    """Where topic records come from.

    ``format`` is ``"kafka"`` or a file format (``"parquet"``, ``"json"``).
    For Kafka, ``options`` holds ``kafka.bootstrap.servers`` and ``subscribe``;
    ``starting_offsets`` defaults to ``"latest"`` as in the live job.
    """

    format: str
    path: str | None = None
    options: dict = field(default_factory=dict)
    starting_offsets: str = "latest"
    max_records_per_trigger: int | None = None


def configured_topics(spark: SparkSession) -> tuple[MessageSource, dict]:
    """The transaction topic to read and the score topic to write, from the
    session settings ``spark.fraudlens.brokers``, ``spark.fraudlens.transactions.topic``
    and ``spark.fraudlens.scores.topic``."""
    brokers = {"kafka.bootstrap.servers": spark.conf.get("spark.fraudlens.brokers")}
    source = MessageSource("kafka", options={**brokers, "subscribe": spark.conf.get("spark.fraudlens.transactions.topic")})
    return source, {**brokers, "topic": spark.conf.get("spark.fraudlens.scores.topic")}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("long").alias("src_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"))


def read_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """The topic records as a streaming DataFrame, values unchanged."""
    if source.format == "kafka":
        r = spark.readStream.format("kafka").options(**source.options) \
            .option("startingOffsets", source.starting_offsets)
        if source.max_records_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(source.max_records_per_trigger))
        return _from_kafka(r.load())
    r = spark.readStream.format(source.format).schema(MESSAGE_SCHEMA).options(**source.options)
    return r.load(source.path).select(*MESSAGE_SCHEMA.fieldNames())


def read_batch(spark: SparkSession, source: MessageSource) -> DataFrame:
    """The same records as a batch DataFrame (for backfills)."""
    if source.format == "kafka":
        r = spark.read.format("kafka").options(**source.options).option("startingOffsets", "earliest")
        return _from_kafka(r.load())
    return spark.read.format(source.format).schema(MESSAGE_SCHEMA).options(**source.options).load(source.path)


def file_source(tables_dir: str, name: str = "payment_messages") -> MessageSource:
    """The archived topic records of ``tables_dir`` read as a file stream.

    The table may be one file or a folder of part files. A file stream takes a
    single file only through a pattern, so the last letter is written as one.
    """
    return MessageSource(format="parquet", path=f"{tables_dir.rstrip('/')}/{name}.parque[t]")
