"""Tests for batch tables, settings, scratch storage and small-table row limits."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.schema import FEATURES
from holdfast.sources import defaults, scratch
from holdfast.sources.batch_table import BatchTable, latest_per_key
from holdfast.sources.files import HadoopFiles
from holdfast.sources.settings import Settings, Tiers
from holdfast.sources.small import collect_small, create_small_table
from tests.support import collect_as_dict


def pairs(spark, **values):
    return create_small_table(spark, values.items(), "key string, value int")


def content(df):
    return collect_as_dict(df, "key", "value")


def test_batch_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), latest_per_key("key"), fan_in=2)
    for batch_id, values in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {"c": 3}, {"a": None}]
    ):
        table.append(batch_id, pairs(spark, **values))
        table.append(batch_id, pairs(spark, replayed=9))
    assert content(table.read()) == {"a": None, "b": 2, "c": 3}
    assert content(table.read_before(2)) == {"a": 1, "b": 2}
    assert content(table.added_by(2)) == {"c": 3}
    folders = [
        {path.split("/")[-2] for path in table.read(i).inputFiles()} for i in range(4)
    ]
    assert [len(names) for names in folders] == [1, 1, 2, 1]


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(5, pairs(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id < 7, 1, raise_error('stop')) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.append(6, failing_df)
    with pytest.raises(ValueError, match="comes after 4"):
        table.append(4, pairs(spark, c=1))
    assert (table.batches(), content(table.read())) == ([5], {"a": 1})


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "ids", max_rows=3)) == 3
    with pytest.raises(ValueError, match="ids has more than 3 rows"):
        collect_small(spark.range(4), "ids", max_rows=3)


def test_default_settings_are_consistent_with_supplied_settings(spark, small_folder):
    built_in = Settings(spark)
    supplied = Settings(spark, small_folder)
    assert built_in.tiers == supplied.tiers == Tiers()
    assert built_in.feature_order == list(FEATURES)
    assert [entry[:2] for entry in built_in.catalog] == [
        entry[:2] for entry in supplied.catalog
    ]
    generic_keys = {
        key for key in supplied.wordings if not key.startswith(("model.", "goal."))
    }
    assert set(defaults.MESSAGE_TEMPLATES) == generic_keys


def test_missing_settings_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        assert Settings(spark, f"{tmp_path}/absent").wordings


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "ids")
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_checkpoint_is_registered_for_deletion_on_exit(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    assert scratch.checkpoint_dataframe(spark.range(3)).count() == 3
    (new_checkpoint,) = set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    fs, hadoop_path = HadoopFiles(spark)._locate(f"file:{new_checkpoint}")
    assert fs.cancelDeleteOnExit(hadoop_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
