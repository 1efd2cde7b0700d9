"""Tests for reading a folder of CSV exports."""

import gzip
import random

import pytest

from holdfast.operators.population import train_users
from holdfast.operators.signup import subscription_starts
from holdfast.plans.ingest import build_features_from_exports
from holdfast.sources import csv_parts, deliveries, roles
from holdfast.sources.csv_exports import (
    Dialect,
    IncompleteInputError,
    find_exports,
    read_exports,
)
from holdfast.sources.csv_parts import read_parts
from holdfast.sources.settings import Tiers
from holdfast.sources.small import create_small_table
from tests import made_up, plain_csv
from tests.support import assert_same_rows, collect_as_dict, session_setting


@pytest.fixture
def exports(tmp_path):
    """Write a complete export folder in which tests can override individual exports."""
    plain_csv.write_exports(tmp_path / "in", made_up.make_edge_case_tables())
    return tmp_path / "in"


def load_roster(spark, folder, content):
    """Return one file's accepted (user, status) rows in file order and its rejected row count."""
    (folder / "[a] train_{users}.csv").write_bytes(content.encode())
    (export,) = find_exports(spark, str(folder))
    result = read_parts(spark, export.path, export.role, export.header, ())
    valid_df = result.records.filter("rejected IS NULL").orderBy("block", "line")
    return [
        tuple(row) for row in valid_df.select("user_id", "churn_status").collect()
    ], result.n_rejected


def reference_roster(content):
    records = plain_csv.parse_records(content)
    rows = [
        (row["user_id"], row["churn_status"])
        for row in plain_csv.load(roles.ROSTER, records)
    ]
    return rows, len(records) - 1 - len(rows)


def test_features_from_csv_match_reference(spark, tmp_path, small_folder):
    files = plain_csv.write_exports(tmp_path / "in", made_up.make_edge_case_tables())
    tables = plain_csv.tables_by_folder(plain_csv.select_input_files(files))[""]
    features_df = build_features_from_exports(
        spark, f"{tmp_path}/in", Tiers(), f"{tmp_path}/out"
    )
    assert_same_rows(features_df, plain_csv.features(tables, small_folder))


def test_missing_roles_and_columns_are_reported_before_writing_output(spark, tmp_path):
    (tmp_path / "train_users.csv").write_text("churn_status\n")
    with pytest.raises(IncompleteInputError) as exc_info:
        build_features_from_exports(spark, str(tmp_path), Tiers(), f"{tmp_path}/out")
    assert "no test quizzes export" in str(exc_info.value)
    assert "train_users.csv lacks user_id" in str(exc_info.value)
    assert "users export" not in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_exports_are_selected_by_header_and_file_name(spark, tmp_path):
    for name in (
        "train_test_a",
        "train_test_b",
        "z_latest_users",
        "0_train_submission",
    ):
        (tmp_path / f"{name}.csv").write_text("churn_status\n")
    (tmp_path / "0_train_notes.txt").write_text("churn_status\n")
    (tmp_path / "0_train_empty.csv").touch()
    (tmp_path / "0_test_ids.csv").write_text("user_id\n")
    names_by_cohort = {
        export.cohort: export.name for export in find_exports(spark, str(tmp_path))
    }
    assert names_by_cohort == {"train": "train_test_a.csv", "test": "train_test_b.csv"}


# Synthetic files with unusual formatting and records with too few or too many fields.
@pytest.mark.parametrize(
    "content",
    [
        '﻿"churn_status",,user_id,user_id\r\n\r\nNone,0,a,z\r\nnone,1, b ,z\r\n"NA",2,c\\,z',
        'user_id,churn_status\nshort\nlong,1,2\nlong,1,\n\n#kept,1\n5" disk,x\n',
        'user_id,churn_status\n"a,""b""\nc",x\n"long\n",'
        + "x" * 5000
        + ',\n"short,\n,"\n',
        'user_id,churn_status\r\n"a\r\nb",x\r\n"c\nd",y\r\n',
        "\n\nuser_id,churn_status\na,x\r\nb,y\n",
        '\ufeffchurn_status,user_id\r\n\r\nx,"a\n\nb"\r\n\ny,c\r\n',
        "user_id,churn_status\r\na,x\r\r\nb,y\r",
        'user_id,churn_status\na,"cut off\r\n',
    ],
)
def test_parsed_files_match_reference_reader(spark, tmp_path, content):
    assert load_roster(spark, tmp_path, content) == reference_roster(content)


@pytest.mark.parametrize(
    "last", ["u5,x", 'u5,"two\nlines"'], ids=["one line each", "multi-line"]
)
def test_exports_and_deliveries_parse_ambiguous_records_consistently(
    spark, tmp_path, last
):
    # Synthetic records on which CSV parsers tend to disagree.
    cases = {
        "u1,churn_status": ("u1", "churn_status"),
        "user_id,churn_status": ("user_id", "churn_status"),
        '"NA\r",vol_churn': ("NA\r", "vol_churn"),
        'u2,"vol_churn\r"': ("u2", "vol_churn\r"),
        " ": (" ", None),
        'u3,"vol_churn" ': ("u3", "vol_churn "),
        '"u4"x,vol_churn': ("u4x", "vol_churn"),
        last: ("u5", last[3:].strip('"')),
    }
    content = "\n".join(["user_id,churn_status", *cases, ""])
    assert load_roster(spark, tmp_path, content) == (list(cases.values()), 0)
    schema = "file_path string, folder string, file_name string, content string"
    files_df = create_small_table(
        spark, [("a/train_u.csv", "a", "train_u.csv", content)], schema
    )
    roster_df = deliveries.load_role(files_df, roles.ROSTER).orderBy("record_no")
    assert roster_df.select("user_id", "churn_status").collect() == list(cases.values())


@pytest.mark.parametrize(
    "quotes", [['x"y', ',"a,b"c'], ['"', ',"']], ids=["closed", "open"]
)
def test_multiple_input_splits_match_single_split(spark, tmp_path, quotes):
    # Fuzz input with many stray quotes and line endings.
    tokens = random.Random(4).choices(
        [*quotes, ",", "\n", "\r\n", "\r", " ", "ab", "é"], k=3000
    )
    content = "\n" * 150 + "user_id,churn_status\n" + "".join(tokens) + "\n"
    single_split = load_roster(spark, tmp_path, content)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"):
        assert (
            load_roster(spark, tmp_path, content)
            == single_split
            == reference_roster(content)
        )


def test_missing_column_in_later_part_file_raises(spark, exports):
    (exports / "a_train_users").mkdir()
    (exports / "a_train_users/0.csv").write_text("user_id,churn_status\na,x\n")
    (exports / "a_train_users/1.csv").write_text("id,churn_status\nb,y\n")
    with pytest.raises(
        IncompleteInputError, match="a part of a_train_users lacks user_id"
    ):
        read_exports(spark, str(exports), ["train"])


def test_dialect_adds_null_values_and_timestamp_formats(spark, exports):
    timestamps = [
        "2025-03-09 02:49",
        "2025-03-09 02:49:00 UTC",
        "2025-03-09T03:49:00+01:00",
        "soon",
    ]
    records = [f"u{i},{timestamp},pro,US" for i, timestamp in enumerate(timestamps)]
    header = ",".join(roles.SUBSCRIPTIONS.columns)
    (exports / "a_train_plans.csv").write_text(
        "\n".join([header, *records, "it's none,,pro,US"])
    )
    dialect = Dialect(["it's none"], ["yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss z"])
    tables = read_exports(spark, str(exports), ["train"], dialect)
    starts_df = subscription_starts(tables.subscriptions)
    epoch_seconds = collect_as_dict(
        starts_df.selectExpr("user_id", "unix_seconds(subscribed_at) s"), "user_id", "s"
    )
    assert epoch_seconds == {
        **dict.fromkeys(["u0", "u1", "u2"], 1_741_488_540),
        "u3": None,
    }


def test_part_files_use_their_own_headers_and_are_ordered_by_name(spark, exports):
    parts_dir = exports / "a_train_users"
    (parts_dir / "resent").mkdir(parents=True)
    (parts_dir / "_SUCCESS").touch()
    (parts_dir / "part-0.csv").write_text("user_id,churn_status\na,first\na,second\n")
    (parts_dir / "part-1.csv").write_text(
        "churn_status,user_id\n" + "third,a\n" * 50 + "first,b\n"
    )
    compressed = gzip.compress(b"user_id,churn_status\nb,late\nc,first\n")
    (parts_dir / "resent/part-0.csv.gz").write_bytes(compressed)
    users_df = train_users(read_exports(spark, str(exports)).user_roster)
    assert collect_as_dict(users_df, "user_id", "churn_status") == dict.fromkeys(
        "abc", "first"
    )


def test_each_multiline_part_file_gets_its_own_partition(spark, tmp_path, monkeypatch):
    # Synthetic part files; every third one has no multiline field.
    statuses = {
        f"u{part}": "two\nlines" if part % 3 else "one line" for part in range(9)
    }
    for user, status in statuses.items():
        (tmp_path / f"{user}.csv").write_text(
            f'user_id,churn_status\n{user},"{status}"\n'
        )
    materialize = csv_parts.materialize
    captured_dfs = []
    monkeypatch.setattr(
        csv_parts,
        "materialize",
        lambda *args: captured_dfs.append(args[0]) or materialize(*args),
    )
    result = read_parts(
        spark, str(tmp_path), roles.ROSTER, ["user_id", "churn_status"], []
    )
    assert collect_as_dict(result.records, "user_id", "churn_status") == statuses
    tasks = (
        captured_dfs[-1]
        .selectExpr("file", "spark_partition_id() AS task")
        .distinct()
        .collect()
    )
    assert sorted(row.task for row in tasks) == list(range(6))


def test_explicit_row_seq_overrides_file_order(spark, exports):
    content = "row_seq,user_id,churn_status\n10,a,no\n9,a,yes\n,a,no"
    (exports / "train_users.csv").write_text(content)
    users_df = train_users(read_exports(spark, str(exports)).user_roster)
    assert collect_as_dict(users_df, "user_id", "churn_status") == {"a": "yes"}
