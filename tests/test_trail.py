"""Trails of stolen money on made-up transfers, against a plain search."""

import random

from fraudlens.operators.trail import funds_trail

SCHEMA = "transaction_id string, user_id string, recipient_id string, event_time long, stolen boolean"


def search(moves, window):
    hops, step = {m[0]: 0 for m in moves if m[4]}, 0
    while True:
        found = {m[0]: step + 1 for m in moves if m[0] not in hops and any(
            hops.get(s[0]) == step and s[2] == m[1] and s[3] < m[3] <= s[3] + window for s in moves)}
        if not found:
            return hops
        hops, step = hops | found, step + 1


def trail(spark, moves, window):
    return {r["transaction_id"]: r["hops"] for r in funds_trail(spark.createDataFrame(moves, SCHEMA), window).collect()}


def test_random_transfers(spark):
    rng = random.Random(5)
    # few accounts give cycles and one busy account; small numbers give equal times and exact windows
    moves = [(f"t{i}", rng.choice("aaaabcdefghij"), rng.choice("aabcdefghijkl"), rng.randrange(300), rng.random() < 0.02) for i in range(250)]
    for window in (0, 1, 7, 40):
        assert trail(spark, moves, window) == search(moves, window)


def test_edges(spark):
    moves = [("theft", "victim", "a", 100, True), ("same time", "a", "b", 100, None), ("last moment", "a", "b", 110, None), ("too late", "a", "b", 111, None),
             ("circle", "b", "a", 115, None), ("again", "a", "b", 120, None), ("own", "b", "b", 116, False)]
    assert trail(spark, moves, 10) == {"theft": 0, "last moment": 1, "circle": 2, "own": 2, "again": 3}
    assert trail(spark, moves[1:], 10) == {}
