"""Writing the job outputs: audit tables, rejects, feature history and stores.

All writers are idempotent: appends first remove rows whose natural key is
already in the target, and replacements write a complete new version of the
table before readers are pointed at it.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import utc_day

_VERSIONS = "_versions"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file through the Hadoop file system: written under
    a temporary name, then renamed into place. Returns False when ``path``
    already exists (someone else committed first); nothing is overwritten."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{os.getpid()}-{time.time_ns()}")
    fs = final.getFileSystem(conf)
    if fs.exists(final):
        return False
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, final))


def _list(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(".") and ".tmp-" not in n)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str],
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows whose ``key`` is not yet in the Parquet table at ``path``.

    Returns the rows that were appended (read back), so a rerun of the same
    input appends nothing.
    """
    fresh = rows
    if _exists(spark, path):
        existing = spark.read.parquet(path).select(*key).distinct()
        fresh = rows.join(existing, list(key), "left_anti")
    w = fresh.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return fresh


def with_transaction_date(df: DataFrame, time_col: str = "transaction_time") -> DataFrame:
    return df.withColumn("transaction_date", utc_day(F.unix_millis(F.col(time_col))))


def write_audit_rows(spark: SparkSession, audit: DataFrame, path: str) -> DataFrame:
    """Append audit rows unique on transaction_id, partitioned by transaction date."""
    return append_new(spark, with_transaction_date(audit), path, ["transaction_id"], ["transaction_date"])


def write_rule_triggers(spark: SparkSession, triggers: DataFrame, path: str) -> DataFrame:
    """Append rule trigger rows unique on (transaction_id, rule_name)."""
    return append_new(spark, triggers, path, ["transaction_id", "rule_name"])


def write_rejects(spark: SparkSession, rejects: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    return append_new(spark, rejects, path, key)


def replace_table(spark: SparkSession, df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and then commit it with a
    marker in ``root/_versions``. Readers take the newest committed version, so
    they see the old or the new table, never a partial one; old versions stay
    until an operator retires them."""
    version = f"v-{time.time_ns():020d}"
    target = f"{root.rstrip('/')}/{version}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    _write_text(spark, f"{root.rstrip('/')}/{_VERSIONS}/{version}", json.dumps({"version": version}))
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = _list(spark, f"{root.rstrip('/')}/{_VERSIONS}")
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{current_version(spark, root)}")


def upsert_table(spark: SparkSession, updates: DataFrame, root: str, key: Sequence[str]) -> str:
    """Replace the rows of the versioned table at ``root`` whose ``key`` appears
    in ``updates`` and add the others, as one new version."""
    if current_version(spark, root) is not None:
        current = read_current(spark, root)
        merged = current.join(updates.select(*key).distinct(), list(key), "left_anti") \
            .unionByName(updates.select(*current.columns))
    else:
        merged = updates
    return replace_table(spark, merged, root)


def publish_values(values: DataFrame, topic: dict | None, folder: str | None = None) -> None:
    """Send ``key``/``value`` rows to a Kafka topic (``topic`` holds
    ``kafka.bootstrap.servers`` and ``topic``), or append them to ``folder``.

    Inside ``foreachBatch`` the Kafka write is at-least-once; consumers
    deduplicate on the transaction id carried in each value.
    """
    if topic:
        values.select("key", "value").write.format("kafka").options(**topic).save()
    elif folder:
        values.write.mode("append").parquet(folder)
