"""Syncing the online store writes the changed users only and ends at the same entries as a full publish."""

import pytest

from fraudlens.plans import online_store as store
from fraudlens.plans.features import online_feature_publish
from tests.compare import compare


def rows(df):
    return sorted(str(sorted(r.asDict().items())) for r in df.collect())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_equal_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    assert compare(store.online_store_sync(spark, tables_dir), tables_dir, store.ONLINE_STORE_SYNC_SQL) == []


def test_syncs_and_merges_end_at_the_full_publish(spark, small, tmp_path):
    root = str(tmp_path / "store")
    everyone = store.run_online_store_sync(spark, small, root, "2026-05-20")
    store.run_online_store_sync(spark, small, root, "2026-05-30")
    before = rows(store.read_online_store(spark, root))
    store.merge_online_store(spark, root)
    assert rows(store.read_online_store(spark, root)) == before
    changed = store.run_online_store_sync(spark, small, root)
    assert 0 < changed < everyone
    assert store.run_online_store_sync(spark, small, root) == 0
    assert rows(store.read_online_store(spark, root)) == rows(online_feature_publish(spark, small))
    assert store.online_store_sync(spark, small, "2026-05-30", "2026-05-30").count() == 0
