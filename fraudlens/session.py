"""Session helpers: shared work folders, time literals and guarded broadcasts."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (rows) that may be shipped to every executor.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or write intermediate
    tables put them under this folder, which every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    name = "-".join(p for p in parts if p)
    return f"{checkpoint_root(spark)}/fraudlens/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Beyond the limit the frame is returned unchanged, so the planner falls back
    to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def epoch_ms(value) -> int:
    """Epoch milliseconds of a UTC timestamp given as text, datetime or number."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() * 1000)


def ts_lit(value) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    return F.timestamp_millis(F.lit(epoch_ms(value)))


def ms_to_ts(col: Column) -> Column:
    return F.timestamp_millis(col)


def ts_to_ms(col: Column) -> Column:
    return F.unix_millis(col)


def floor_ms(col: Column, unit_ms: int) -> Column:
    return F.floor(col / F.lit(unit_ms)).cast("long") * F.lit(unit_ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond column."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_hour_ts(ms: Column) -> Column:
    """An epoch-millisecond column truncated to its UTC hour, as a timestamp."""
    return F.timestamp_millis(floor_ms(ms, 3_600_000))


def truncate_ts(ts: Column, unit_ms: int) -> Column:
    """A timestamp truncated to a multiple of ``unit_ms`` since the epoch (UTC)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit_ms * 1000)).cast("long")
                              * F.lit(unit_ms * 1000))


def local_session(app: str = "fraudlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with UTC time and AQE on.

    On a single machine the checkpoint root may be a local folder; a cluster
    session must name a shared one in ``spark.checkpoint.dir``.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not checkpoint_root_or_none(spark):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fraudlens-checkpoints-"))
    return spark


def checkpoint_root_or_none(spark: SparkSession) -> str | None:
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return None


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint root and read it back.

    Used where a plan consumes the same intermediate result several times
    (for example the deduplicated archive feeding several ordered scans): the
    result is computed once, lineage is cut, and later branches read only the
    columns they need. Losing an executor afterwards costs a re-read, not a
    recomputation.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
