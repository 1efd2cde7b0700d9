"""Tests for CSV drop folder ingestion, checked against a pure-Python reference reader."""

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.plans import ingest
from holdfast.queries import deliveries as queries
from holdfast.sources import deliveries
from holdfast.sources.roles import REQUIRED_INPUTS, ROLES
from holdfast.sources.settings import Tiers
from tests import made_up, plain_csv
from tests.support import assert_same_rows, physical_plan

# Synthetic files, several of them intentionally malformed.
EDGE_CASE_FILES = {
    "names/.train_users.csv": "user_id,churn_status\n",
    "names/a_train_test_users.csv": '﻿\r\n"user_id",churn_status,user_id\r\n1,NA,2\r\n\r\n3',
    "names/b_train_test_users.csv": ',churn_status\n0,none\n1,"x,\r\n""y""",\n""\n',
    "names/latest_plans.csv": "subscription_plan,subscription_start_date, user_id",
    "names/TRAIN_plans.CSV": "subscription_plan,subscription_start_date\n",
    "names/train_Predictions.csv": "subscription_plan,subscription_start_date\n",
    "names/train_test_both.csv": "frustration,first_feature,flow_type\n",
    "names/train_two_roles.csv": "failure_code,card_brand,card_funding,purchase_type,"
    "purchase_amount_dollars\n,,,Gift, 1e1 \n,,,\\,5s\n",
    "nothing/test_ids.csv": "user_id\n1\n",
    "nothing/train_empty.csv": "",
    "nothing/train_unreadable.csv": None,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, medium_folder):
    """Combine the sample deliveries, the edge-case files and two folders with overlapping IDs."""
    contents = dict(EDGE_CASE_FILES)
    for seed in (1, 2):
        tables = made_up.make_edge_case_tables(seed)
        exports = plain_csv.write_exports(tmp_path_factory.mktemp("twin"), tables)
        contents |= {
            f"twin{seed}/{file['file_name']}": file["content"] for file in exports
        }
    contents["twin2/test_users.csv"] = "user_id,churn_status\nNA,\n"
    files = pq.read_table(f"{medium_folder}/delivered_files.parquet").to_pylist()
    files += [
        dict(zip(files[0], (path, *path.split("/"), content)))
        for path, content in contents.items()
    ]
    target_dir = tmp_path_factory.mktemp("deliveries")
    pq.write_table(pa.Table.from_pylist(files), target_dir / "delivered_files.parquet")
    shutil.copyfile(
        f"{medium_folder}/country_tiers.parquet", target_dir / "country_tiers.parquet"
    )
    return str(target_dir)


@pytest.fixture(scope="module")
def files(folder):
    return pq.read_table(f"{folder}/delivered_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def chosen(files):
    return plain_csv.select_input_files(files)


@pytest.fixture(scope="module")
def lacking_inputs(files, chosen):
    return {(file["folder"], *key) for file in files for key in REQUIRED_INPUTS} - set(
        chosen
    )


@pytest.fixture(scope="module")
def lacking_columns(chosen):
    return {
        (*key, column, name)
        for key, (name, records) in chosen.items()
        for column in plain_csv.ROLE_BY_NAME[key[2]].required
        if column not in records[0]
    }


def get_table_rows(chosen, table_name):
    return [
        row
        for tables in plain_csv.tables_by_folder(chosen).values()
        for row in tables[table_name]
    ]


def test_catalog(spark, folder, chosen):
    catalog = sorted(queries.dataset_catalog(spark, folder).collect())
    assert catalog == sorted(
        (*key, name, len(records[0])) for key, (name, records) in chosen.items()
    )
    assert [row[1:4] for row in catalog if row.folder in ("names", "nothing")] == [
        ("test", "props", "latest_plans.csv"),
        ("test", "users", "b_train_test_users.csv"),
        ("train", "purch", "train_two_roles.csv"),
        ("train", "quizzes", "train_test_both.csv"),
        ("train", "users", "a_train_test_users.csv"),
    ]


def test_missing_datasets(spark, folder, lacking_inputs):
    folders = [key[0] for key in lacking_inputs]
    expected_rows = sorted((*key, folders.count(key[0])) for key in lacking_inputs)
    assert sorted(queries.missing_datasets(spark, folder).collect()) == expected_rows
    assert folders.count("nothing") == 11


def test_missing_columns(spark, folder, lacking_columns):
    assert sorted(queries.missing_columns(spark, folder).collect()) == sorted(
        lacking_columns
    )


def test_loads_usage_and_payment_files(spark, folder, chosen):
    assert_same_rows(
        queries.load_usage_files(spark, folder), get_table_rows(chosen, "generations")
    )
    assert_same_rows(
        queries.load_payment_files(spark, folder),
        get_table_rows(chosen, "payment_attempts"),
    )


def test_every_record_is_loaded_or_rejected(spark, folder, chosen, tmp_path):
    summary_df = ingest.load_deliveries(
        deliveries.read_delivered_files(spark, folder), str(tmp_path)
    )
    expected_summary, expected_rejected = [], []
    for key, (name, (header, *records)) in chosen.items():
        valid = [record for record in records if len(record) <= len(header)]
        n_non_null = sum(
            field not in plain_csv.NULL_VALUES for record in valid for field in record
        )
        loaded = plain_csv.load(plain_csv.ROLE_BY_NAME[key[2]], [header, *records])
        n_users = len({row["user_id"] for row in loaded} - {None})
        n_null = len(valid) * len(header) - n_non_null
        expected_summary.append(
            (*key, len(valid), len(records) - len(valid), n_null, n_users)
        )
        numbered = enumerate(records, 1)
        expected_rejected += [
            (*key, name, i, record)
            for i, record in numbered
            if len(record) > len(header)
        ]
    assert sorted(summary_df.collect()) == sorted(expected_summary)
    rejected_rows = spark.read.parquet(f"{tmp_path}/rejected").collect()
    reparsed = [
        (*row[:-1], *plain_csv.parse_records(row.record)) for row in rejected_rows
    ]
    assert sorted(reparsed) == sorted(expected_rejected)
    assert sorted(queries.rejected_records(spark, folder).collect()) == sorted(
        rejected_rows
    )
    for role in ROLES:
        output_df = spark.read.parquet(f"{tmp_path}/{role.table}")
        assert_same_rows(output_df, get_table_rows(chosen, role.table))


def test_splitting_large_files_across_tasks_preserves_results(spark, folder):
    files_df = deliveries.read_delivered_files(spark, folder)
    catalog = deliveries.materialize_catalog(files_df)
    split_df = deliveries.parse_records(files_df, catalog, large_file_bytes=2000)
    assert_same_rows(split_df, deliveries.parse_records(files_df, catalog))


@pytest.mark.parametrize("max_paths, shuffles", [(10**6, False), (0, True)])
def test_file_contents_are_never_shuffled(
    spark, folder, chosen, no_auto_broadcast, monkeypatch, max_paths, shuffles
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_PATHS", max_paths)
    attempts_df = queries.load_payment_files(spark, folder)
    plan = physical_plan(attempts_df)
    assert ("Exchange hashpartitioning" in plan) == shuffles
    explode_to_scan_plan = re.search(r"(?s)Generate posexplode.*?FileScan", plan)[0]
    assert "Exchange" not in explode_to_scan_plan
    assert_same_rows(attempts_df, get_table_rows(chosen, "payment_attempts"))


@pytest.mark.parametrize(
    "max_paths", [10**6, 0], ids=["few skipped", "too many to broadcast"]
)
def test_features_are_built_per_complete_folder(
    spark,
    folder,
    chosen,
    lacking_inputs,
    lacking_columns,
    tmp_path,
    monkeypatch,
    max_paths,
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_PATHS", max_paths)
    skipped_folders = {issue[0] for issue in lacking_inputs | lacking_columns}
    expected_rows = [
        {"folder": name, **row}
        for name, tables in plain_csv.tables_by_folder(chosen).items()
        if name not in skipped_folders
        for row in plain_csv.features(tables, folder).to_pylist()
    ]
    files_df = deliveries.read_delivered_files(spark, folder)
    assert_same_rows(
        ingest.build_features_from_deliveries(files_df, Tiers(), str(tmp_path)),
        expected_rows,
    )
    reported_issues = set(spark.read.parquet(f"{tmp_path}/skipped").collect())
    assert reported_issues == lacking_columns | {
        (*key, None, None) for key in lacking_inputs
    }
