"""End-to-end CLI tests, from CSV exports to output reports."""

import csv
import logging
import re
import shutil

import pyarrow.parquet as pq
import pytest

from holdfast import cli
from holdfast.operators.picks import most_used_models, collect_model_picks
from holdfast.sources import defaults
from holdfast.sources.csv_exports import read_exports
from holdfast.sources.roles import ROLES
from holdfast.streaming.quiz import FirstQuizStream
from tests import plain_csv
from tests.support import assert_same_rows, expected

SMALL_BUDGET = ["--trials", "2", "--max-trees", "10"]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory, medium_folder):
    folder = tmp_path_factory.mktemp("exports")
    tables = {
        role.table: pq.read_table(f"{medium_folder}/{role.table}.parquet")
        for role in ROLES
    }
    files = plain_csv.write_exports(
        folder, {name: table.to_pylist() for name, table in tables.items()}
    )
    parsed_tables = plain_csv.tables_by_folder(plain_csv.select_input_files(files))[""]
    return str(folder), plain_csv.features(parsed_tables, medium_folder).to_pandas()


def read_output_rows(folder):
    rows = []
    for part in folder.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return sorted(rows, key=lambda row: list(row.values()))


def test_run_writes_reports_and_matches_train_then_predict(
    spark, exports, tmp_path, caplog
):
    folder, features = exports
    with caplog.at_level(logging.INFO, "holdfast"):
        assert cli.main(["run", folder, f"{tmp_path}/run", *SMALL_BUDGET]) == 0
    for message in (
        "test cohort:",
        "best of 2 trials",
        "thresholds:",
        "'line': 'class_1'",
    ):
        assert message in caplog.text

    report = read_output_rows(tmp_path / "run/predictions")
    users = features.query("cohort == 'test'").set_index("user_id")
    assert [row["user_id"] for row in report] == sorted(users.index)
    assert read_output_rows(tmp_path / "run/churn_status") == [
        {"user_id": row["user_id"], "churn_status": row["churn_type"]} for row in report
    ]
    assert len(read_output_rows(tmp_path / "run/attribution_summary")) == 54
    assert all(
        float(row["roc_auc"]) > 0.7
        for row in read_output_rows(tmp_path / "run/holdout_metrics")
    )

    churn_probs = {"not_churned": [], "vol_churn": [], "invol_churn": []}
    templates = [
        re.escape(template) for _, template in defaults.REASON_TEMPLATES.values()
    ]
    reason_pattern = "|".join(templates).replace(re.escape("{value}"), r"-?[\d.]+%?")
    for row in report:
        churn_probs[row["churn_type"]].append(
            float(row["churn_probability"].removesuffix("%"))
        )
        assert bool(row["recommended_action"]) == (row["churn_type"] != "not_churned")
        assert bool(row["discount_pct"]) == (row["churn_type"] == "invol_churn")
        assert all(
            re.fullmatch(f"{reason_pattern}|", row[f"reason_{rank}"])
            for rank in (1, 2, 3)
        )
        if row["discount_pct"]:
            suggests_card_switch = (
                defaults.MESSAGE_TEMPLATES["recovery.switch_card"]
                in row["recommended_action"]
            )
            assert suggests_card_switch == users.has_prepaid[row["user_id"]]
    assert max(churn_probs["not_churned"]) <= min(
        min(churn_probs["vol_churn"]), min(churn_probs["invol_churn"])
    )

    assert cli.main(["train", folder, f"{tmp_path}/model", *SMALL_BUDGET]) == 0
    # Derive model picks from both cohorts; the test exports alone would give different picks.
    tables = read_exports(spark, folder)
    picks = collect_model_picks(
        most_used_models(tables.generations, tables.quiz_answers)
    )
    picks.write.parquet(f"{tmp_path}/settings/model_picks.parquet")
    shutil.copytree(folder, tmp_path / "new", ignore=shutil.ignore_patterns("train_*"))
    options = ["--model", f"{tmp_path}/model", "--settings", f"{tmp_path}/settings"]
    assert cli.main(["predict", f"{tmp_path}/new", f"{tmp_path}/later", *options]) == 0
    assert read_output_rows(tmp_path / "later/predictions") == report
    assert any(re.search("image_|video_", row["recommended_action"]) for row in report)


def test_incomplete_input_prints_error_and_exits_with_code_2(spark, tmp_path, capsys):
    assert cli.main(["run", str(tmp_path), f"{tmp_path}/out"]) == 2
    assert "no train users export" in capsys.readouterr().err


def test_query_command_runs_named_query(spark, small_folder, tmp_path):
    assert (
        cli.main(["query", small_folder, str(tmp_path), "--name", "churn_labels"]) == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/churn_labels")
    assert_same_rows(output_df, expected("churn_labels", small_folder))


def test_query_command_accepts_training_budget_and_rejects_settings(
    spark, small_folder, tmp_path
):
    command = ["query", small_folder, str(tmp_path), "--name", "boosting_loss_curve"]
    assert cli.main([*command, "--max-trees", "3"]) == 0
    assert spark.read.parquet(f"{tmp_path}/boosting_loss_curve").count() == 4
    with pytest.raises(SystemExit):
        cli.main([*command, "--settings", small_folder])


def test_stream_command_processes_all_available_data(spark, small_folder, tmp_path):
    (tmp_path / "quiz_answers.parquet").mkdir()
    shutil.copy(
        f"{small_folder}/quiz_answers.parquet", tmp_path / "quiz_answers.parquet"
    )
    assert (
        cli.main(["stream", str(tmp_path), f"{tmp_path}/job", "--job", "first-quiz"])
        == 0
    )
    output_df = FirstQuizStream(spark, f"{tmp_path}/job").read()
    assert_same_rows(output_df, expected("first_quiz_with_count", small_folder))
