"""Tests that streaming jobs match the batch queries despite late data, failures and replays."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.queries.warehouse import Warehouse
from holdfast.sources.roles import PURCHASES
from holdfast.streaming.job import read_stream
from holdfast.streaming.payments import CountryRiskStream, PaymentLinkStream
from holdfast.streaming.quiz import FirstQuizStream
from holdfast.streaming.risk import RiskScoreStream
from holdfast.streaming.usage import DailyUsageStream, UsageFeatureStream
from tests.support import assert_same_rows, expected

NUM_BATCHES = 3


def run_with_injected_failures(job, source_folder, landing_folder):
    """Stream tables in three batches, failing just after one commit and just before the next."""
    for role in job.inputs:
        table = pq.read_table(f"{source_folder}/{role.table}.parquet")
        (landing_folder / role.name).mkdir(parents=True)
        for batch_id in range(NUM_BATCHES):
            batch = table.take(list(range(batch_id, table.num_rows, NUM_BATCHES)))
            pq.write_table(batch, landing_folder / role.name / f"{batch_id}.parquet")

    files, call_counter = job.table._files, count(1)
    create_json = files.create_json

    def failing_commit(path, content):
        call_number = next(call_counter)
        if call_number != 2:
            create_json(path, content)
        if call_number in (1, 2):
            raise OSError("stopped by the test")

    def run_job():
        streams = (
            read_stream(
                job.spark, f"{landing_folder}/{role.name}", role, maxFilesPerTrigger=1
            )
            for role in job.inputs
        )
        job.start(*streams).awaitTermination()

    files.create_json = failing_commit
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
    run_job()
    assert job.table.batches()[-NUM_BATCHES:] == list(range(NUM_BATCHES))
    return job.read()


def test_usage_features(spark, awkward_folder, tmp_path):
    job = UsageFeatureStream(spark, f"{tmp_path}/job")
    result = run_with_injected_failures(job, awkward_folder, tmp_path)
    assert_same_rows(result, expected("usage_features_with_first_use", awkward_folder))


def test_daily_usage_matches_batch_and_quarantines_null_timestamps(
    spark, awkward_folder, tmp_path
):
    job = DailyUsageStream(spark, f"{tmp_path}/job")
    result = run_with_injected_failures(job, awkward_folder, tmp_path)
    assert_same_rows(result, expected("daily_usage", awkward_folder))
    null_timestamp_count = expected("clean_usage", awkward_folder)[
        "created_at"
    ].null_count
    assert job.untimed.read().count() == null_timestamp_count > 0


def test_first_quiz(spark, awkward_folder, tmp_path):
    job = FirstQuizStream(spark, f"{tmp_path}/job")
    result = run_with_injected_failures(job, awkward_folder, tmp_path)
    assert_same_rows(result, expected("first_quiz_with_count", awkward_folder))


def test_payment_links(spark, awkward_folder, tmp_path):
    job = PaymentLinkStream(spark, f"{tmp_path}/job")
    result = run_with_injected_failures(job, awkward_folder, tmp_path)
    assert_same_rows(result, expected("link_payments", awkward_folder))


def test_country_risk(spark, awkward_folder, tmp_path):
    purchases = Warehouse(spark, awkward_folder).table(PURCHASES)
    job = CountryRiskStream(spark, f"{tmp_path}/job", purchases)
    result = run_with_injected_failures(job, awkward_folder, tmp_path)
    assert_same_rows(result, expected("country_fail_rates", awkward_folder))


@pytest.mark.parametrize(
    "folder", ["small_folder", "awkward_folder"], ids=["listed", "inferred"]
)
def test_risk_scores(spark, request, folder, tmp_path):
    warehouse = Warehouse(spark, request.getfixturevalue(folder))
    job = RiskScoreStream(spark, f"{tmp_path}/job", warehouse.ensembles)
    job.prepare(warehouse.tables, warehouse.settings.tiers)
    assert job.read().filter("gen_count != 0 OR churn_prob != initial_prob").isEmpty()
    result = run_with_injected_failures(job, warehouse.folder, tmp_path)
    assert_same_rows(
        result, expected("scores_before_and_after_usage", warehouse.folder)
    )
