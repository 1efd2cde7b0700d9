"""Tests for failure recovery and idempotency in stateful batch jobs."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from holdfast.plans import feature_store
from holdfast.queries.warehouse import Warehouse
from tests.support import assert_same_rows, expected

STAGE_RESULTS = {
    "features": "feature_table",
    "classes": "classify_churn",
    "reasons": "top_reasons",
    "report": "retention_report",
}


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_feature_update_is_atomic_and_idempotent(
    spark, small_folder, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, small_folder)
    is_old = F.col("loaded_at") < datetime(2025, 4, 15, tzinfo=timezone.utc)
    new_events = warehouse.tables.where_events(~is_old)
    store = feature_store.FeatureStore(spark, str(tmp_path), warehouse.settings.tiers)
    store.apply(1, warehouse.tables.where_events(is_old))
    initial_snapshot = store.read().toArrow()

    def inject_failure(*_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(feature_store, "assemble", inject_failure)
        store.apply(2, new_events)
    assert_same_rows(store.read(), initial_snapshot)
    with pytest.raises(ValueError, match="update 2 stopped midway"):
        store.apply(3, new_events)

    assert store.apply(2, new_events)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not store.apply(2, new_events)
    with pytest.raises(ValueError, match="update 0 cannot follow update 2"):
        store.apply(0, new_events)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(store.read(), expected("feature_table", small_folder))
    rewritten_count = spark.read.parquet(f"{tmp_path}/features/data/2-*").count()
    assert 0 < rewritten_count < initial_snapshot.num_rows


def test_mid_month_incremental_loads_lose_no_data(
    spark, small_folder, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, small_folder)
    store = feature_store.FeatureStore(spark, str(tmp_path), warehouse.settings.tiers)
    cutoff, early, later = (
        datetime(2025, 4, day, tzinfo=timezone.utc) for day in (1, 5, 20)
    )

    def filter_loaded_before(timestamp):
        return warehouse.tables.where_events(F.col("loaded_at") < timestamp)

    def inject_failure(*_):
        raise OSError("stopped by the test")

    feature_store.apply_incremental_loads(store, filter_loaded_before(early), cutoff)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(store, "_changed_rows", inject_failure)
        feature_store.apply_incremental_loads(
            store, filter_loaded_before(later), cutoff
        )
    feature_store.apply_incremental_loads(store, warehouse.tables, cutoff)
    assert_same_rows(store.read(), expected("feature_table", small_folder))
    mtimes_before = get_file_mtimes(tmp_path)
    feature_store.apply_incremental_loads(store, warehouse.tables, cutoff)
    assert get_file_mtimes(tmp_path) == mtimes_before
