"""Decoding raw topic records into typed transactions, with a quarantine.

A record is valid when its value is a JSON object whose present fields have
the transaction field types (unknown fields ignored, absent fields null) and
transaction_id, user_id, amount and event_time are non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import config as C
from fraudlens.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS

_CORRUPT = "_corrupt_record"
PARSE_SCHEMA = T.StructType(TRANSACTION_FIELDS.fields + [T.StructField(_CORRUPT, T.StringType())])
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_FIELDS = [f.name for f in TRANSACTION_FIELDS.fields if isinstance(f.dataType, T.StringType)]
NUMBER_FIELDS = [f.name for f in TRANSACTION_FIELDS.fields
                 if isinstance(f.dataType, (T.DecimalType, T.DoubleType))]


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return (value.rlike(r"^\s*\{") & F.try_parse_json(value).isNotNull()
            & (F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1))


def wrong_token_type(value: Column) -> Column:
    """True when a string field carries a non-string token or a numeric field
    carries a string. Spark's JSON reader would coerce both silently."""
    record = F.try_parse_json(value)

    def kind(name: str) -> Column:
        """The type of a top-level field, VOID if it is null or absent."""
        return F.coalesce(F.schema_of_variant(F.variant_get(record, f"$.{name}", "variant")), F.lit("VOID"))

    wrong = F.lit(False)
    for name in STRING_FIELDS:
        wrong = wrong | ~kind(name).isin("STRING", "VOID")
    for name in NUMBER_FIELDS:
        wrong = wrong | (kind(name) == "STRING")
    return wrong


def parse_records(raw: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the 20 typed transaction fields, ``is_valid`` and ``reason``
    ('unparseable', 'missing_required' or null) to each raw record."""
    value = F.col(value_col)
    parsed = raw.withColumn("_p", F.from_json(value, PARSE_SCHEMA, PARSE_OPTIONS))
    unparseable = (value.isNull() | F.col("_p").isNull() | F.col(f"_p.{_CORRUPT}").isNotNull()
                   | ~F.coalesce(is_json_object(value), F.lit(False)) | wrong_token_type(value))
    missing = F.lit(False)
    for f in C.MESSAGE_REQUIRED_FIELDS:
        missing = missing | F.col(f"_p.{f}").isNull()
    reason = F.when(unparseable, F.lit("unparseable")).when(missing, F.lit("missing_required"))
    out = parsed.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())
    return out.select(*[c for c in raw.columns], *[F.col(f"_p.{c}").alias(c) for c in TRANSACTION_COLUMNS],
                      "is_valid", "reason")


def valid_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid")).select("src_partition", "src_offset", *TRANSACTION_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_valid")).select(
        "src_partition", "src_offset", "broker_time", F.col("msg_value").alias("raw_value"), "reason")


def first_record_per_transaction(valid: DataFrame) -> DataFrame:
    """Redeliveries collapsed: each transaction's record with the least
    (src_partition, src_offset); an aggregation with a partial stage."""
    cols = [c for c in valid.columns if c != "transaction_id"]
    return (valid.groupBy("transaction_id")
            .agg(F.min_by(F.struct(*cols), F.struct("src_partition", "src_offset")).alias("_r"))
            .select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))
