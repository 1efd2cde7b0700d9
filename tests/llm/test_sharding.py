"""Tests for virtual-slot sharding: balance, positions and data movement during rebalancing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from holdfast.llm import queries, sharding
from holdfast.llm.sharding import SlotLoads, SlotMap, SlotMapStore, assign_shards
from tests.llm.texts import EDGE_CASE_ROWS, documents, runs_python
from tests.support import physical_plan, records


def shard_sizes(slot_map, loads):
    sizes = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.shards, loads.sizes):
        sizes[shard] += size
    return sizes


def assert_contiguous(rows, position_col):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shard_assignments_balance_forty_shards_without_python_udfs(
    spark, medium_folder
):
    assignments_df = queries.shard_assignments(spark, medium_folder)
    assert not runs_python(physical_plan(assignments_df))
    rows, sizes = records(assignments_df), Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert_contiguous(rows, "slot")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_size_checksum_and_position_to_every_row(spark, tmp_path, rows):
    actual = records(
        assign_shards(documents(spark, rows), SlotMapStore(spark, str(tmp_path)), 3)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in actual)
        == expected
    )
    assert_contiguous(actual, "position")


@pytest.mark.parametrize("n_shards", [9, 10, 11])
def test_rebalancing_keeps_data_movement_near_minimum(n_shards):
    loads = SlotLoads((1,) * 2048, tuple(random.Random(0).choices(range(1000), k=2048)))
    old_map = SlotMap.balanced(loads, 10)
    new_map = old_map.rebalanced(loads, n_shards)
    sizes = shard_sizes(new_map, loads)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / n_shards
    moved_bytes = sum(
        size
        for size, a, b in zip(loads.sizes, old_map.shards, new_map.shards)
        if a != b
    )
    assert moved_bytes <= 1.05 * sum(sizes) * abs(n_shards - 10) / 10


def test_rebalancing_isolates_skewed_slot_and_balances_other_shards():
    uniform = SlotLoads((1,) * 64, (10,) * 64)
    skewed = SlotLoads(uniform.records, (5_000, *uniform.sizes[1:]))
    sizes = shard_sizes(
        SlotMap.balanced(uniform, 4).rebalanced(skewed, 4, tolerance=0), skewed
    )
    assert sorted(sizes) == [210, 210, 210, 5_000]


def test_slot_maps_are_versioned_and_determine_output_shards(spark, tmp_path):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(400)])
    store = SlotMapStore(spark, str(tmp_path / "map"))
    loads = sharding.compute_slot_loads(docs)
    map_v1 = store.update(loads, 4)
    assert store.update(loads, 4) == map_v1
    map_v2 = store.update(loads, 5)
    assert store.versions() == [1, 2] and store.load(1) == map_v1
    moved_rows = sharding.moved_records(docs, map_v1, map_v2).collect()
    assert {row.to_shard for row in moved_rows} == {4} and len(
        moved_rows
    ) == pytest.approx(80, abs=2)

    sharding.write_shards(docs, map_v2, str(tmp_path / "shards"))
    new_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=4"))
    assert {row.doc_id for row in new_shard_df.collect()} == {
        row.doc_id for row in moved_rows
    }
