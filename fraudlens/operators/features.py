"""Per-transaction rolling features and history rules.

Nearly all users have few rows. Theirs are shuffled once, by user, and every
output is a plain window over the user's history (``over_whole_histories``).

One user (a payout aggregator) can hold a large share of all rows, though. A
user-wide window would put all of it in one task, where a sliding range frame
also costs rows x frame size. So for users with more than ``BUSY_ROWS`` rows no
window is partitioned by user alone (``over_slices``):

* Every ordered window is partitioned by ``(user_id, slice)``, a slice being
  five minutes of event time. A hot user is split into as many tasks as it has
  active slices.
* State that crosses slices (previous transaction, last known country, running
  totals) comes from a per-(user, slice) summary table, one row per active
  user-slice, whose own window per user spans at most the number of hours in
  the data. It is joined back on (user_id, slice), which is how the rows are
  already partitioned, so that join adds no shuffle of the rows.
* A trailing window (t - W, t] is a difference of running totals:
  total(<= t) - total(<= t - W). The second term is read off a copy of each
  row shifted forward by W, so both terms are running sums over one
  time-ordered event stream: O(n), peers at the same millisecond included.
* Distinct counts use the same trick. A merchant is counted once in
  (t - W, t] through its first row in the window, that is a row whose previous
  row with the same merchant lies at or before t - W. Rows whose previous
  same-merchant row is closer than W form the set V; distinct = rows with a
  merchant in the window - (V rows up to t - V rows whose previous
  same-merchant time + W <= t).
* "At least two countries in (t - W, t]" holds exactly when some row in the
  window changes country from the previous row with a country, and that
  previous row is also inside the window; counted with the same difference.

All of this is built from DataFrame windows, aggregates, unions and
equi-joins; there is no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.scoring import cross_border
from fraudlens.session import broadcast_if_small, stage_table

SLICE_MS = 5 * 60 * 1000
#: A user with more rows than this has its history worked on in slices.
BUSY_ROWS = 5_000

ALL_FEATURES = frozenset({
    "txn_count_1h", "txn_amount_avg_7d", "unique_merchants_24h", "time_since_last_txn_sec",
    "device_age_days", "cross_border_ratio_30d",
    "velocity", "amount_anomaly", "geo_impossible", "small_then_large", "account_takeover",
    "first_seen",
})
SIX_FEATURES = ("txn_count_1h", "txn_amount_avg_7d", "unique_merchants_24h",
                "time_since_last_txn_sec", "device_age_days", "cross_border_ratio_30d")
HISTORY_FLAGS = ("velocity", "amount_anomaly", "geo_impossible", "small_then_large", "account_takeover")

# Input columns each output is computed from, besides the ids and event_time.
FEATURE_INPUTS = {
    "txn_count_1h": (),
    "txn_amount_avg_7d": ("amount_usd",),
    "unique_merchants_24h": ("merchant_id",),
    "time_since_last_txn_sec": (),
    "device_age_days": ("device_id",),
    "cross_border_ratio_30d": ("country_code", "recipient_country"),
    "velocity": (),
    "amount_anomaly": ("amount_usd",),
    "geo_impossible": ("country_code",),
    "small_then_large": ("amount_usd",),
    "account_takeover": ("amount_usd", "is_first_device_txn", "country_code"),
    "first_seen": ("device_id",),
}


def inputs_of(need: Iterable[str]) -> list[str]:
    """The input columns that the outputs in ``need`` are computed from."""
    return sorted({c for name in need for c in FEATURE_INPUTS[name]})


_T = "event_time"
_ID = "transaction_id"
_U = "user_id"


def slice_of(ms: Column, slice_ms: int = SLICE_MS) -> Column:
    return F.floor(ms / F.lit(slice_ms)).cast("long")


# --------------------------------------------------------------------------
# Ordered scans: previous values along (event_time, transaction_id)
# --------------------------------------------------------------------------

def user_order_scan(tx: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Add, per row, values that depend on the user's earlier rows:

    ``prev_time`` (previous row's event_time), ``prev_country`` (struct of time
    and country of the last earlier row with a country), ``hour_rank`` (position
    in the user's UTC hour), ``home_country`` and ``is_user_first``. Without a
    ``country_code`` column the countries are null.
    """
    cc = F.col("country_code") if "country_code" in tx.columns else F.lit(None).cast("string")
    base = tx.withColumn("_s", slice_of(F.col(_T), slice_ms))
    w_in = Window.partitionBy(_U, "_s").orderBy(_T, _ID)
    w_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    # Rank in the user's clock hour: within a slice when slices nest in hours
    # (plus the hour's rows in earlier slices), else over the hour itself.
    nested = slice_ms <= C.HOUR_MS and C.HOUR_MS % slice_ms == 0
    w_hour = w_in if nested else Window.partitionBy(_U, F.floor(F.col(_T) / F.lit(C.HOUR_MS))).orderBy(_T, _ID)
    nn_struct = F.when(cc.isNotNull(), F.struct(F.col(_T).alias("t"), F.col(_ID).alias("id"), cc.alias("c")))
    scanned = (base
               .withColumn("_prev_t_in", F.lag(_T).over(w_in))
               .withColumn("_prev_nn_in", F.max(nn_struct).over(w_before))
               .withColumn("_rank_in", F.row_number().over(w_hour)))

    slices = base.groupBy(_U, "_s").agg(
        F.max(_T).alias("_last_t"),
        F.max(nn_struct).alias("_last_nn"),
        F.min(F.struct(F.col(_T).alias("t"), F.col(_ID).alias("id"), cc.alias("c"))).alias("_first"),
        F.count(F.lit(1)).alias("_n"))
    w_s = Window.partitionBy(_U).orderBy("_s")
    hour_of_slice = F.floor(F.col("_s") * F.lit(slice_ms) / F.lit(C.HOUR_MS))
    w_hs = Window.partitionBy(_U, hour_of_slice).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        _U, "_s",
        F.max("_last_t").over(w_s.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_t"),
        F.max("_last_nn").over(w_s.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_nn"),
        F.min("_first").over(Window.partitionBy(_U)).alias("_user_first"),
        (F.coalesce(F.sum("_n").over(w_hs), F.lit(0)) if nested else F.lit(0)).alias("_hour_before"))

    out = scanned.join(slices, [_U, "_s"], "left")
    prev_nn = F.coalesce(F.col("_prev_nn_in"), F.col("_before_nn"))
    return (out
            .withColumn("hour_rank", F.col("_rank_in") + F.col("_hour_before"))
            .withColumn("prev_time", F.coalesce(F.col("_prev_t_in"), F.col("_before_t")))
            .withColumn("prev_country", F.struct(prev_nn["t"].alias("t"), prev_nn["c"].alias("c")))
            .withColumn("home_country", F.col("_user_first")["c"])
            .withColumn("is_user_first", (F.col("_user_first")["t"] == F.col(_T))
                        & (F.col("_user_first")["id"] == F.col(_ID)))
            .drop("_prev_t_in", "_prev_nn_in", "_before_t", "_before_nn", "_user_first", "_s", "_rank_in",
                  "_hour_before"))


def merchant_repeat_times(tx: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Rows with a merchant and ``prev_merchant_time``: the time of the user's
    previous row with the same merchant (exact string), null for the first."""
    m = (tx.where(F.col("merchant_id").isNotNull())
         .select(_U, "merchant_id", _ID, _T)
         .withColumn("_s", slice_of(F.col(_T), slice_ms)))
    w_in = Window.partitionBy(_U, "merchant_id", "_s").orderBy(_T, _ID)
    scanned = m.withColumn("_prev_in", F.lag(_T).over(w_in))
    slices = m.groupBy(_U, "merchant_id", "_s").agg(F.max(_T).alias("_last_t"))
    w_s = Window.partitionBy(_U, "merchant_id").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(_U, "merchant_id", "_s", F.max("_last_t").over(w_s).alias("_before_t"))
    return (scanned.join(slices, [_U, "merchant_id", "_s"], "left")
            .select(_U, _ID, _T, F.coalesce("_prev_in", "_before_t").alias("prev_merchant_time")))


def device_first_seen(rows: DataFrame, tx: DataFrame | None = None) -> DataFrame:
    """Add ``device_first_time`` and ``first_seen`` (no earlier row of the same
    user and device in (event_time, transaction_id) order); null without a device.

    The per-device minimum is a partial aggregation; the join back is an
    equi-join on (user_id, device_id), which adaptive execution splits when one
    device dominates.
    """
    tx = rows if tx is None else tx
    firsts = (tx.where(F.col("device_id").isNotNull())
              .groupBy(_U, "device_id")
              .agg(F.min(F.struct(F.col(_T).alias("t"), F.col(_ID).alias("id"))).alias("_dev_first")))
    out = rows.join(firsts, [_U, "device_id"], "left")
    first = F.col("_dev_first")
    return (out
            .withColumn("device_first_time", first["t"])
            .withColumn("first_seen", F.when(F.col("device_id").isNotNull(),
                                             (first["t"] == F.col(_T)) & (first["id"] == F.col(_ID))))
            .drop("_dev_first"))


# --------------------------------------------------------------------------
# Trailing windows as differences of running totals
# --------------------------------------------------------------------------

# Running-total columns: added at a row's own time ("c_") or at a shifted time
# ("d_"), and the outputs that read each. Only the totals of the requested
# outputs are carried and summed.
_TOTALS = {
    "txn_count_1h": ("c_n", "d_n1h"),
    "txn_amount_avg_7d": ("c_n", "c_usd", "d_n7d", "d_usd7d"),
    "amount_anomaly": ("c_n", "c_usd", "d_n7d", "d_usd7d"),
    "cross_border_ratio_30d": ("c_n", "c_cb", "d_n30d", "d_cb30d"),
    "unique_merchants_24h": ("c_mnn", "d_mnn24", "c_vm", "d_vm"),
    "small_then_large": ("c_small", "d_small"),
    "geo_impossible": ("c_chg", "d_chg"),
}
# Totals also needed strictly before a row's time.
_PRIOR_TOTALS = {"amount_anomaly": ("c_n", "c_usd"), "small_then_large": ("c_small",)}
# Totals of dollar amounts; the others are counts.
_DECIMAL_TOTALS = {"c_usd": "decimal(18,2)", "d_usd7d": "decimal(18,2)"}


def _names(table: dict[str, tuple[str, ...]], need: set[str]) -> list[str]:
    return sorted({c for name in need for c in table.get(name, ())})


def _event(t_ev: Column, values: dict[str, Column], totals: list[str]) -> Column:
    return F.struct(t_ev.cast("long").alias("t_ev"),
                    *[values.get(c, F.lit(None)).cast(_DECIMAL_TOTALS.get(c, "long")).alias(c) for c in totals])


def _stream(rows: DataFrame, need: set[str], carry: list[str], totals: list[str], limits: Mapping) -> DataFrame:
    """Explode each row into its own event plus the shifted copies the
    requested features need; the own event keeps the carried columns."""
    one = F.lit(1)
    t = F.col(_T)
    own = {"c_n": one}
    shifted: list[Column] = []

    def copy(at: Column, **values: Column) -> Column:
        return _event(at, values, totals)

    if "txn_count_1h" in need:
        shifted.append(copy(t + C.WINDOW_1H_MS, d_n1h=one))
    if need & {"txn_amount_avg_7d", "amount_anomaly"}:
        own["c_usd"] = F.col("amount_usd")
        shifted.append(copy(t + C.WINDOW_7D_MS, d_n7d=one, d_usd7d=F.col("amount_usd")))
    if "cross_border_ratio_30d" in need:
        own["c_cb"] = cross_border(F.col("country_code"), F.col("recipient_country")).cast("long")
        shifted.append(copy(t + C.WINDOW_30D_MS, d_n30d=one, d_cb30d=own["c_cb"]))
    if "unique_merchants_24h" in need:
        paid = F.col("merchant_id").isNotNull()
        own["c_mnn"] = F.when(paid, one)
        shifted.append(F.when(paid, copy(t + C.WINDOW_24H_MS, d_mnn24=one)))
    if "small_then_large" in need:
        small = F.col("amount_usd") < F.lit(limits["small_then_large"]["small_max_usd"])
        own["c_small"] = F.when(small, one)
        shifted.append(F.when(small, copy(t + limits["small_then_large"]["window_ms"], d_small=one)))
    if "geo_impossible" in need:
        changed = F.col("_chg")
        own["c_chg"] = F.when(changed, one)
        shifted.append(F.when(changed, copy(F.col("prev_country")["t"] + limits["geo_impossible"]["window_ms"],
                                               d_chg=one)))

    own_rows = rows.select(_U, F.lit(True).alias("_is_row"), *carry, _event(t, own, totals).alias("_e"))
    copies = rows.select(_U, F.explode(F.array_compact(F.array(*shifted))).alias("_e")).select(
        _U, F.lit(False).alias("_is_row"), *[F.lit(None).alias(c) for c in carry], "_e")
    return own_rows.unionByName(copies)


def _merchant_events(repeats: DataFrame, carry_types: dict[str, str], totals: list[str]) -> DataFrame:
    """V-set events: +1 at the row's time and -1 at previous-same-merchant time + 24h,
    for rows whose previous same-merchant row is less than 24 hours earlier."""
    in_v = F.col("prev_merchant_time").isNotNull() & \
        (F.col(_T) - F.col("prev_merchant_time") < F.lit(C.WINDOW_24H_MS))
    one = F.lit(1)
    ev = F.array(_event(F.col(_T), {"c_vm": one}, totals),
                 _event(F.col("prev_merchant_time") + C.WINDOW_24H_MS, {"d_vm": one}, totals))
    return (repeats.where(in_v)
            .select(_U, F.lit(False).alias("_is_row"),
                    *[F.lit(None).cast(t).alias(c) for c, t in carry_types.items()],
                    F.explode(ev).alias("_e")))


def _running_totals(stream: DataFrame, carry: list[str], totals: list[str], prior: list[str],
                    slice_ms: int = SLICE_MS) -> DataFrame:
    """Per own row, the running ``totals`` up to its time ("upto_") and the
    ``prior`` ones strictly before it ("prior_")."""
    s = stream.select(_U, "_is_row", *carry, "_e.*").withColumn("_s", slice_of(F.col("t_ev"), slice_ms))
    w = Window.partitionBy(_U, "_s").orderBy("t_ev")
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    running = s.select(
        _U, "_s", "_is_row", *carry,
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(f"r_{c}") for c in totals],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"bef_{c}") for c in prior],
    ).where(F.col("_is_row"))

    # Opening balance of each (user, slice): totals of all earlier slices of the user.
    per_slice = s.groupBy(_U, "_s").agg(*[F.sum(c).alias(c) for c in totals])
    w_s = Window.partitionBy(_U).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    opening = per_slice.select(_U, "_s", *[F.coalesce(F.sum(c).over(w_s), F.lit(0)).alias(f"o_{c}") for c in totals])
    return running.join(opening, [_U, "_s"], "left").select(
        *carry, _U,
        *[(F.coalesce(F.col(f"o_{c}"), F.lit(0)) + F.col(f"r_{c}")).alias(f"upto_{c}") for c in totals],
        *[(F.coalesce(F.col(f"o_{c}"), F.lit(0)) + F.col(f"bef_{c}")).alias(f"prior_{c}") for c in prior])


def enrich(tx: DataFrame, need: Iterable[str] = ALL_FEATURES, keep: Iterable[str] = (),
           slice_ms: int = SLICE_MS, limits: Mapping[str, Mapping] = C.HISTORY_THRESHOLDS,
           busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Per-transaction features and history-rule flags.

    ``tx`` holds one row per transaction with the input columns of the outputs
    picked by ``need`` (see ``FEATURE_INPUTS``); others are not read. ``keep``
    lists further columns to carry through. Users with more than ``busy_rows``
    rows are worked on in time slices of ``slice_ms`` (shorter slices spread a
    very busy user over more tasks, longer ones cut the per-slice summary rows).
    ``limits`` holds the thresholds of each history flag.
    Output columns: transaction_id, user_id, event_time, amount_usd if ``tx``
    has it, the kept columns and the requested outputs.
    """
    need = set(need)
    keep = [c for c in dict.fromkeys(["amount_usd", *keep]) if c in tx.columns and c not in (_ID, _U, _T)]
    inputs = [c for c in inputs_of(need) if c not in keep]
    tx = stage_table(tx.select(_ID, _U, _T, *keep, *inputs), "transactions")
    busy = stage_table(tx.groupBy(_U).count().where(F.col("count") > F.lit(busy_rows)).select(_U), "busy-users")
    if busy.isEmpty():
        return over_whole_histories(tx, need, keep, limits)
    busy = broadcast_if_small(busy)
    return over_whole_histories(tx.join(busy, _U, "left_anti"), need, keep, limits).unionByName(
        over_slices(tx.join(busy, _U, "left_semi"), need, keep, slice_ms, limits))


def over_whole_histories(tx: DataFrame, need: set[str], keep: list[str], limits: Mapping[str, Mapping]) -> DataFrame:
    """The outputs of ``enrich`` for users whose whole history fits a task with ease."""
    ordered = Window.partitionBy(_U).orderBy(_T, _ID)
    by_time = Window.partitionBy(_U).orderBy(_T)
    by_device = Window.partitionBy(_U, "device_id").orderBy(_T, _ID)
    by_hour = Window.partitionBy(_U, F.floor(F.col(_T) / F.lit(C.HOUR_MS))).orderBy(_T, _ID)
    t, usd, country = F.col(_T), F.col("amount_usd"), F.col("country_code")
    small = limits["small_then_large"]

    def trailing(value: Column, window_ms: int, upto: int = 0) -> Column:
        """An aggregate over (t - window, t], or without the rows at t if ``upto`` is -1."""
        return value.over(by_time.rangeBetween(1 - window_ms, upto))

    def total(value: Column) -> Column:
        return F.coalesce(value, F.lit(0))

    n = F.count(F.lit(1))
    week, earlier = C.WINDOW_7D_MS, trailing(n, C.WINDOW_7D_MS, -1)
    located = F.col("country_code").isNotNull() & F.first(country).over(ordered).isNotNull()
    outputs = {
        "txn_count_1h": lambda: trailing(n, C.WINDOW_1H_MS).cast("int"),
        "txn_amount_avg_7d": lambda: total(trailing(F.sum(usd), week)).cast("double") / trailing(n, week).cast("double"),
        "unique_merchants_24h": lambda: F.size(trailing(F.collect_set("merchant_id"), C.WINDOW_24H_MS)),
        "time_since_last_txn_sec": lambda: F.floor((t - F.lag(_T).over(ordered)) / F.lit(1000)).cast("long"),
        "cross_border_ratio_30d": lambda: trailing(F.count_if(cross_border(country, F.col("recipient_country"))), C.WINDOW_30D_MS).cast("double")
        / trailing(n, C.WINDOW_30D_MS).cast("double"),
        "amount_anomaly": lambda: (earlier > 0) & (usd * earlier > F.lit(limits["amount_anomaly"]["factor"]) * total(trailing(F.sum(usd), week, -1))),
        "geo_impossible": lambda: F.coalesce(trailing(F.min(country), limits["geo_impossible"]["window_ms"])
                                             != trailing(F.max(country), limits["geo_impossible"]["window_ms"]), F.lit(False)),
        "small_then_large": lambda: (usd > F.lit(small["large_min_usd"]))
        & (trailing(F.count_if(usd < F.lit(small["small_max_usd"])), small["window_ms"], -1) > 0),
        "account_takeover": lambda: F.coalesce(
            F.col("is_first_device_txn") & (usd >= F.lit(limits["account_takeover"]["min_usd"])) & located
            & (country != F.first(country).over(ordered)) & (F.row_number().over(ordered) > 1), F.lit(False)),
        "velocity": lambda: F.row_number().over(by_hour) > F.lit(limits["velocity"]["limit"]),
        "device_age_days": lambda: F.when(F.col("device_id").isNotNull(), F.floor(
            (t - F.first(_T).over(by_device)) / F.lit(C.DAY_MS)).cast("int")),
        "first_seen": lambda: F.when(F.col("device_id").isNotNull(), F.row_number().over(by_device) == 1),
    }
    # by user first: the windows by device and hour then need no shuffle of their own
    return tx.repartition(_U).select(_ID, _U, _T, *keep, *[column().alias(name) for name, column in outputs.items() if name in need])


def over_slices(tx: DataFrame, need: set[str], keep: list[str], slice_ms: int, limits: Mapping[str, Mapping]) -> DataFrame:
    """The outputs of ``enrich`` for users with many rows, from time slices (see the module docstring)."""
    rows = tx
    if need & {"time_since_last_txn_sec", "velocity", "account_takeover", "geo_impossible"}:
        rows = user_order_scan(rows, slice_ms)
    if need & {"device_age_days", "first_seen"}:
        rows = device_first_seen(rows, tx)

    direct: dict[str, Column] = {}
    usd = F.col("amount_usd")
    if "time_since_last_txn_sec" in need:
        direct["time_since_last_txn_sec"] = F.floor((F.col(_T) - F.col("prev_time")) / F.lit(1000)).cast("long")
    if "device_age_days" in need:
        direct["device_age_days"] = F.floor(
            (F.col(_T) - F.col("device_first_time")) / F.lit(C.DAY_MS)).cast("int")
    if "first_seen" in need:
        direct["first_seen"] = F.col("first_seen")
    if "velocity" in need:
        direct["velocity"] = F.col("hour_rank") > F.lit(limits["velocity"]["limit"])
    if "account_takeover" in need:
        home = F.col("home_country")
        direct["account_takeover"] = F.coalesce(
            F.col("is_first_device_txn") & (usd >= F.lit(limits["account_takeover"]["min_usd"]))
            & F.col("country_code").isNotNull() & home.isNotNull()
            & (F.col("country_code") != home) & ~F.col("is_user_first"), F.lit(False))
    carry = [_ID, _T, *keep, *direct]
    windowed = need & set(_TOTALS)
    if not windowed:
        return rows.select(_ID, _U, _T, *keep, *[v.alias(k) for k, v in direct.items()])

    extra = [F.col(c) for c in inputs_of(windowed) if c not in keep]
    if "geo_impossible" in need:
        previous = F.col("prev_country")
        extra += [previous, (F.col("country_code").isNotNull() & previous["c"].isNotNull()
                             & (previous["c"] != F.col("country_code"))).alias("_chg")]
    rows = rows.select(_ID, _U, _T, *keep, *[v.alias(k) for k, v in direct.items()], *extra)
    if direct or "geo_impossible" in need:
        # The scans above feed several branches below; compute them once.
        rows = stage_table(rows, "ordered-rows")
    totals, prior = _names(_TOTALS, windowed), _names(_PRIOR_TOTALS, windowed)
    stream = _stream(rows, windowed, carry, totals, limits)
    if "unique_merchants_24h" in need:
        repeats = stage_table(merchant_repeat_times(tx, slice_ms), "merchant-repeats")
        stream = stream.unionByName(_merchant_events(repeats, dict(rows.select(*carry).dtypes), totals))
    tot = _running_totals(stream, carry, totals, prior, slice_ms)

    def P(c: str) -> Column:
        return F.col(f"upto_{c}")

    def B(c: str) -> Column:
        return F.col(f"prior_{c}")

    feats: dict[str, Column] = {}
    if "txn_count_1h" in need:
        feats["txn_count_1h"] = (P("c_n") - P("d_n1h")).cast("int")
    if "txn_amount_avg_7d" in need:
        feats["txn_amount_avg_7d"] = (P("c_usd") - P("d_usd7d")).cast("double") / \
            (P("c_n") - P("d_n7d")).cast("double")
    if "unique_merchants_24h" in need:
        feats["unique_merchants_24h"] = ((P("c_mnn") - P("d_mnn24")) - (P("c_vm") - P("d_vm"))).cast("int")
    if "cross_border_ratio_30d" in need:
        feats["cross_border_ratio_30d"] = (P("c_cb") - P("d_cb30d")).cast("double") / \
            (P("c_n") - P("d_n30d")).cast("double")
    if "amount_anomaly" in need:
        n = B("c_n") - P("d_n7d")
        total = B("c_usd") - P("d_usd7d")
        feats["amount_anomaly"] = (n > 0) & (usd * n > F.lit(limits["amount_anomaly"]["factor"]) * total)
    if "small_then_large" in need:
        feats["small_then_large"] = (usd > F.lit(limits["small_then_large"]["large_min_usd"])) & ((B("c_small") - P("d_small")) > 0)
    if "geo_impossible" in need:
        feats["geo_impossible"] = (P("c_chg") - P("d_chg")) > 0
    return tot.select(_ID, _U, _T, *keep, *direct, *[v.alias(k) for k, v in feats.items()])
