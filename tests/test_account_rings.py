from collections import Counter, defaultdict

import pytest

from fraudlens.plans.investigation import account_rings
from fraudlens.plans.reports import latest_labels
from fraudlens.plans.scoring import load_for


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_rings_equal_a_plain_search(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = load_for(spark, folder, (), ["device_id", "ip_address"]).collect()
    users_of, ring = defaultdict(set), {}
    for r in rows:
        ring[r.user_id] = {r.user_id}
        for kind in ("device_id", "ip_address"):
            if r[kind] is not None:
                users_of[kind, r[kind]].add(r.user_id)
    for users in users_of.values():
        joined = set().union(*(ring[u] for u in users))
        for u in joined:
            ring[u] = joined
    stolen = {r.transaction_id for r in latest_labels(spark, folder).where("is_fraud").collect()}
    fraud = Counter(r.user_id for r in rows if r.transaction_id in stolen)
    want = {(u, min(g), len(g), fraud[u], sum(fraud[x] > 0 for x in g)) for u, g in ring.items() if len(g) > 1}
    assert {tuple(r) for r in account_rings(spark, folder).collect()} == want
