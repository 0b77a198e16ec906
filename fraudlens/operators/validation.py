"""Record-level checks of transactions against the schema contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import config as C


def violations(required=C.REQUIRED_FIELDS, enums=C.ENUM_FIELDS) -> Column:
    """'missing:F' for each null required field in schema order, then
    'bad_enum:F' for each value outside its set (exact comparison)."""
    checks = [F.when(F.col(f).isNull(), F.lit(f"missing:{f}")) for f in required]
    checks += [F.when(F.col(f).isNotNull() & ~F.col(f).isin(*values), F.lit(f"bad_enum:{f}"))
               for f, values in enums]
    return F.array_compact(F.array(*checks)).cast("array<string>")


def validate(tx: DataFrame) -> DataFrame:
    return (tx.withColumn("violations", violations())
              .withColumn("is_first_device_txn", F.coalesce(F.col("is_first_device_txn"), F.lit(False)))
              .withColumn("is_valid", F.size("violations") == 0))
