"""Triggers and scores joined as streams: the limit, repeats, restarts and triggers without a score."""

import datetime as dt
from decimal import Decimal

import pytest
from fraudlens.streaming import rule_effectiveness as live
from tests.compare import compare

TRIGGERS = "transaction_id string, rule_name string, triggered_at timestamp"
SCORES = "transaction_id string, scored_at timestamp, decision string, fraud_score decimal(5,4)"


def at(minute, second=0):
    return dt.datetime(2026, 5, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, seconds=second)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_replay_equals_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    assert compare(live.stream_rule_effectiveness(spark, tables_dir), tables_dir, live.STREAM_RULE_EFFECTIVENESS_SQL) == []
