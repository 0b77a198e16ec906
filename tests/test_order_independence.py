"""Features do not depend on input row order or partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.operators import features as feat
from fraudlens.plans.scoring import ENRICH_INPUTS, load_usd


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000), parts=st.integers(min_value=1, max_value=7))
def test_enrichment_ignores_row_order(spark, small, seed, parts):
    tx = load_usd(spark, small, ENRICH_INPUTS)
    cols = ["transaction_id", *sorted(feat.ALL_FEATURES)]
    base = feat.enrich(tx, keep=["device_id", "is_first_device_txn"]).select(*cols)
    shuffled = tx.orderBy(F.rand(seed)).repartition(parts)
    other = feat.enrich(shuffled, keep=["device_id", "is_first_device_txn"]).select(*cols)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, other.collect()))
