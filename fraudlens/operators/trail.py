"""Following money through the accounts that pass it on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import stage_table


def funds_trail(transfers: DataFrame, window_ms: int) -> DataFrame:
    """The transfers that may carry stolen money, with ``hops`` from the theft.

    ``transfers`` has transaction_id, user_id, recipient_id, event_time and ``stolen``
    (whether the transfer itself is fraud). A transfer is on the trail if it is stolen,
    or if its sender got money from a transfer on the trail earlier and at most
    ``window_ms`` before. ``hops`` is the least number of onward transfers.

    The search goes one hop a round. Time is cut into slices as long as the window. Of
    the money that reaches an account in a slice, the earliest arrival tells which of
    the account's later transfers in that slice are on the trail, and the latest one
    tells it for the next slice. So a round joins transfers with one row for each
    account and slice, never with each other, and an account with very many transfers
    costs no more than these. A transfer that is on the trail leaves the search, which
    ends also where money goes in circles.
    """
    length = max(1, window_ms)
    slice_of = lambda time: F.floor(time / F.lit(length)).cast("long")
    columns = ["transaction_id", "user_id", "recipient_id", "event_time"]
    moves = stage_table(transfers.select(*columns, slice_of(F.col("event_time")).alias("slice"), F.coalesce("stolen", F.lit(False)).alias("stolen")), "transfers")
    reached = stage_table(moves.where("stolen").select(*columns, F.lit(0).alias("hops")), "trail")
    trail, hops = reached, 0
    while not reached.isEmpty():
        hops += 1
        arrivals = (reached.groupBy(F.col("recipient_id").alias("user_id"), slice_of(F.col("event_time")).alias("slice"))
                    .agg(F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")))
        now = arrivals.select("user_id", "slice", "earliest", F.lit(None).cast("long").alias("latest"))
        later = arrivals.select("user_id", F.col("slice") + 1, F.lit(None).cast("long"), "latest")
        marks = now.union(later).groupBy("user_id", "slice").agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        passed_on = (F.col("event_time") > F.col("earliest")) | (F.col("latest") >= F.col("event_time") - F.lit(window_ms))
        found = moves.join(marks, ["user_id", "slice"]).where(passed_on).select(*columns, F.lit(hops).alias("hops"))
        reached = stage_table(found.join(trail.select("transaction_id"), "transaction_id", "left_anti").select(trail.columns), "trail")
        trail = trail.unionByName(reached)
    return trail
