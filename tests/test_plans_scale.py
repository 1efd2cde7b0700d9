"""Tests for physical plan properties that matter on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins, links, payments
from holdfast.operators.joins import KeyFilter, salted_join
from holdfast.plans.feature_store import FeatureStore
from holdfast.operators.ranks import running_totals
from holdfast.queries import deliveries, explanations, features, retention
from holdfast.sources.roles import ATTEMPTS, PURCHASES
from holdfast.sources.settings import Tiers
from holdfast.sources.small import broadcast_if_small
from holdfast.sources.tables import SourceTables
from holdfast.streaming.payments import PaymentLinkStream
from tests.support import (
    assert_same_rows,
    collect_plan_metrics,
    physical_plan,
    shuffled_bytes,
    make_source_table,
)


def test_table_is_broadcast_only_within_row_limit(spark):
    facts_df = spark.range(100).hint("merge")
    lookup_df = spark.range(10)
    for limit, strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        joined_df = facts_df.join(broadcast_if_small(lookup_df, limit), "id")
        assert strategy in physical_plan(joined_df)
        assert joined_df.count() == 10


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, many_partitions, payload
):
    events_df = spark.range(0, 6000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", f"{payload} AS payload"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS fact").hint("merge")
    joined_df = salted_join(events_df, lookup_df, ["key"], rows_per_piece=100)
    assert_same_rows(joined_df, events_df.join(lookup_df, "key"))
    task_assignments = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert task_assignments.query("key == 0").task.value_counts().max() < 1000


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    facts_df = spark.range(200_000).selectExpr(
        "if(id % 100 = 0, nullif(id % 7, 1), id % 2 * 5) AS key"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "-id AS fact")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert "_piece" in physical_plan(joined_df)
    assert_same_rows(
        *(df.groupBy(df.columns).count() for df in (joined_df, expected_df))
    )


def test_salted_join_and_running_totals_are_stable_after_shuffle_output_loss(
    spark, many_partitions
):
    events_df = spark.range(0, 3000, 1, 8).selectExpr("id", "id % 3 * id % 50 AS key")
    joined_df = salted_join(
        events_df, spark.range(50).toDF("key").hint("merge"), ["key"], 100
    )
    for df in (
        joined_df,
        running_totals(joined_df, [], [F.desc("id")], {"keys": "key"}),
    ):
        rows_before = sorted(df.collect())
        spark_env = spark.sparkContext._jsc.env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(df.collect()) == rows_before


def test_transaction_with_many_buyers_triggers_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    attempts_df = make_source_table(
        session, ATTEMPTS, [{"user_id": None, "transaction_id": "t"}] * 2
    )
    purchases_df = session.range(30_000).selectExpr(
        "'train' AS cohort",
        "string(id) AS user_id",
        "if(id > 0, 't', 'other') AS transaction_id",
    )
    charges_df = payments.assign_charges(
        payments.attempts_to_charges(attempts_df), links.buyers_of(purchases_df)
    )
    for df, rows_per_buyer in (
        (links.link_payments(attempts_df, purchases_df), 2),
        (charges_df, 1),
    ):
        assert len(df.collect()) == 29_999 * rows_per_buyer
        assert "skew=true" in physical_plan(df)


def test_catalog_applies_window_group_limit_before_shuffle(spark, small_folder):
    plan = physical_plan(deliveries.dataset_catalog(spark, small_folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_feature_table_scans_usage_once_and_avoids_python_udfs(spark, small_folder):
    plan = physical_plan(features.feature_table(spark, small_folder))
    assert len(re.findall(r"FileScan parquet \[[^\]]*generation_id", plan)) == 1
    assert "loaded_at" not in plan and "card_brand" not in plan
    assert not re.search(
        "Python|SinglePartition|NestedLoop|Cartesian|Window|collect_", plan
    )
    assert plan.count("BroadcastExchange") == 1


def test_user_profiles_pushes_down_cohort_filter_and_prunes_columns(
    spark, small_folder
):
    plan = physical_plan(retention.user_profiles(spark, small_folder))
    assert plan.count("FileScan") == plan.count("EqualTo(cohort,test)") == 3
    assert "created_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        explanations.top_reasons,
        explanations.feature_attributions,
        explanations.attribution_summary,
    ],
)
def test_attribution_udf_is_evaluated_once_per_user(spark, small_folder, query):
    plan = physical_plan(query(spark, small_folder))
    assert plan.count("ArrowEvalPython") == plan.count("tree_contributions(") == 1


def test_attribution_udf_receives_only_sampled_rows(
    spark, medium_folder, many_partitions
):
    summary_df = explanations.sampled_attribution_summary(
        spark, medium_folder, size=100
    )
    udf_metrics = [
        metrics
        for name, metrics in collect_plan_metrics(summary_df)
        if name == "ArrowEvalPython"
    ]
    assert [metrics["pythonNumRowsReceived"] for metrics in udf_metrics] == [100]
    assert not re.search("rangepartitioning|SinglePartition", physical_plan(summary_df))


def test_large_key_filter_prunes_rows_before_shuffle(
    spark, no_auto_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    filtered_df = KeyFilter(spark.range(0, 200_000, 100)).keep(spark.range(200_000))
    shuffle_counts = [
        metrics.get("shuffleRecordsWritten", 0)
        for _, metrics in collect_plan_metrics(filtered_df)
    ]
    assert sorted(row.id for row in filtered_df.collect()) == list(
        range(0, 200_000, 100)
    )
    assert 2_000 <= max(shuffle_counts) < 2_500


def make_one_row_per_user(spark, role, n_users):
    """Generate one row per train user, with a unique transaction linked only through a purchase."""
    column_exprs = {
        "cohort": "'train'",
        "user_id": "NULL" if role is ATTEMPTS else "md5(string(id))",
        "transaction_id": "md5(string(-id))",
        "billing_address_country": "'US'",
        "row_seq": "id",
    }
    fields = map(str.split, role.table_schema.split(", "))
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
        for name, sql_type in fields
    )
    return spark.range(0, n_users, 1, 1).selectExpr(*columns)


def feature_updates(spark, folder, n_users):
    store = FeatureStore(spark, folder, Tiers())

    def apply_batch(batch_id, batch_size):
        def make_table(role):
            return make_one_row_per_user(
                spark, role, n_users if role.ordered else batch_size
            )

        store.apply(batch_id, SourceTables.by_role(make_table))

    return apply_batch


def link_batches(spark, folder, _):
    job = PaymentLinkStream(spark, folder)

    def apply_batch(batch_id, batch_size):
        attempts_df, purchases_df = (
            make_one_row_per_user(spark, role, batch_size)
            for role in (ATTEMPTS, PURCHASES)
        )
        job.store(batch_id, job.changes(attempts_df, purchases_df))

    return apply_batch


@pytest.mark.parametrize("job", [feature_updates, link_batches])
def test_incremental_update_shuffle_size_does_not_grow_with_history(
    spark, tmp_path, no_auto_broadcast, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    shuffle_sizes = []
    for n_users in (1_000, 50_000):
        apply_batch = job(spark, f"{tmp_path}/{n_users}", n_users)
        apply_batch(0, n_users)
        bytes_before = shuffled_bytes(spark)
        apply_batch(1, 1_000)
        shuffle_sizes.append(shuffled_bytes(spark) - bytes_before)
    assert 0 < shuffle_sizes[1] < 1.2 * shuffle_sizes[0]
