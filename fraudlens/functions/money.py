"""Currency conversion to US dollars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import broadcast_if_small


def usd_expr(amount: Column, units_per_usd: Column) -> Column:
    """amount / units_per_usd, half-up to cents; a missing rate counts as 1."""
    rate = F.coalesce(units_per_usd, F.lit(1).cast("decimal(12,4)"))
    return F.round(amount / rate, 2).cast("decimal(18,2)")


def with_usd(txns: DataFrame, rates: DataFrame, out: str = "amount_usd") -> DataFrame:
    """Add ``out`` with the amount in US dollars.

    The rate table holds one row per currency, so it is broadcast after a row
    count check; the match on currency is exact (``'thb'`` gets rate 1).
    """
    r = rates.select(F.col("currency").alias("_fx_currency"), F.col("units_per_usd").alias("_fx_rate"))
    joined = txns.join(broadcast_if_small(r), txns["currency"] == F.col("_fx_currency"), "left")
    return joined.withColumn(out, usd_expr(F.col("amount"), F.col("_fx_rate"))).drop("_fx_currency", "_fx_rate")
