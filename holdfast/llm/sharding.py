"""Sharding with a fixed number of virtual slots.

A record's id always hashes to the same virtual slot. A small, versioned map assigns slots to shards
and balances the shards by bytes. Rebalancing updates the map and moves only whole slots.
"""

import bisect
import heapq
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.sources.files import HadoopFiles

VIRTUAL_SLOTS = 8_192
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotLoads:
    """The record count and size in bytes of each virtual slot."""

    records: tuple[int, ...]
    sizes: tuple[int, ...]


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: ``shards[slot]`` is the shard assigned to a slot."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: SlotLoads, n_shards: int) -> "SlotMap":
        """Build the initial map by assigning slots, largest first, to the least-loaded shard."""
        return cls(0, 0, (-1,) * len(loads.sizes)).rebalanced(loads, n_shards)

    def rebalanced(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.02
    ) -> "SlotMap":
        """Return the next map version, rebalanced for new loads or a new shard count.

        A slot moves only if its shard was removed, or if the largest and smallest shards differ by
        more than ``tolerance`` times the mean shard size and the move reduces the imbalance.
        """
        sizes = loads.sizes
        if len(sizes) != len(self.shards) or not 0 < n_shards <= len(sizes):
            raise ValueError(
                f"the map has {len(self.shards)} slots, and a shard needs one or more"
            )
        shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        unassigned = []
        for size, slot in sorted(zip(sizes, range(len(sizes)))):
            shard = self.shards[slot]
            (shard_slots[shard] if 0 <= shard < n_shards else unassigned).append(
                (size, slot)
            )
        _assign_slots(unassigned, shard_slots)
        _rebalance_shards(shard_slots, tolerance * sum(sizes) / n_shards)
        assignments = sorted(
            (slot, shard)
            for shard, slots in enumerate(shard_slots)
            for _, slot in slots
        )
        return SlotMap(
            self.version + 1, n_shards, tuple(shard for _, shard in assignments)
        )

    def shard_of(self, virtual_slot: Column) -> Column:
        """Return an expression that looks up the shard for a virtual slot."""
        return _array_literal(self.shards, "int")[virtual_slot]


class SlotMapStore:
    """Stores each version of a slot map as a separate Parquet table in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = HadoopFiles(spark)

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        name_parts = (
            entry.name.partition("=") for entry in self._files.entries(self._folder)
        )
        return sorted(
            int(version) for key, _, version in name_parts if key == "version"
        )

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        rows = sorted(
            self._spark.read.parquet(f"{self._folder}/version={version}").collect()
        )
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def update(self, loads: SlotLoads, n_shards: int) -> SlotMap:
        """Return a map balanced for ``loads``, publishing a new version only if it changed."""
        versions = self.versions()
        if not versions:
            return self._publish(SlotMap.balanced(loads, n_shards))
        current = self.load(versions[-1])
        updated = current.rebalanced(loads, n_shards)
        unchanged = (updated.n_shards, updated.shards) == (
            current.n_shards,
            current.shards,
        )
        return current if unchanged else self._publish(updated)

    def _publish(self, slot_map: SlotMap) -> SlotMap:
        staging_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        entries = F.posexplode(_array_literal(slot_map.shards, "int")).alias(
            "virtual_slot", "shard"
        )
        n_shards = F.lit(slot_map.n_shards).alias("n_shards")
        self._spark.range(1, numPartitions=1).select(entries, n_shards).write.parquet(
            staging_path
        )
        self._files.rename(staging_path, f"{self._folder}/version={slot_map.version}")
        return slot_map


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text length (0 if null) plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def virtual_slot(n_slots: int = VIRTUAL_SLOTS) -> Column:
    """Hash a record to a virtual slot by id only, so duplicate texts are spread across slots."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_slots)).cast("int")


def compute_slot_loads(docs: DataFrame, n_slots: int = VIRTUAL_SLOTS) -> SlotLoads:
    """Aggregate record counts and bytes per virtual slot. Collects at most ``n_slots`` rows."""
    totals = (
        docs.groupBy(virtual_slot(n_slots))
        .agg(F.count("*"), F.sum(record_size()))
        .collect()
    )
    record_counts = [0] * n_slots
    sizes = [0] * n_slots
    for slot, count, size in totals:
        record_counts[slot], sizes[slot] = count, size
    return SlotLoads(tuple(record_counts), tuple(sizes))


def assign_shards(
    docs: DataFrame, store: SlotMapStore, n_shards: int, n_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Update the stored slot map and assign each row a shard and a position within it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``position`` (contiguous from 0 within
    a shard), ``virtual_slot`` and ``map_version``. No text is shuffled, and the row-numbering
    window is partitioned by virtual slot rather than by shard. Null text is treated as empty. Rows
    with the same id, including null, share a slot but get distinct positions. Empty slots are
    distributed evenly across shards.
    """
    loads = compute_slot_loads(docs, n_slots)
    slot_map = store.update(loads, n_shards)
    rows_per_shard, slot_offsets = [0] * n_shards, []
    for shard, n_records in zip(slot_map.shards, loads.records):
        slot_offsets.append(rows_per_shard[shard])
        rows_per_shard[shard] += n_records

    slot = F.col("virtual_slot")
    row_num = F.row_number().over(
        Window.partitionBy(slot).orderBy("doc_id", "size", "text_crc32")
    )
    return docs.select(
        "doc_id",
        record_size().alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        virtual_slot(n_slots).alias("virtual_slot"),
    ).withColumns(
        {
            "shard": slot_map.shard_of(slot),
            "position": _array_literal(slot_offsets, "bigint")[slot] + row_num - 1,
            "map_version": F.lit(slot_map.version),
        }
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write the rows to a new folder partitioned by shard, replacing any existing ``shard`` column.

    Large shards are split across tasks, so a shard may have several files.
    """
    shard = slot_map.shard_of(virtual_slot(len(slot_map.shards)))
    sharded = docs.withColumn("shard", shard).hint("rebalance", "shard")
    sharded.write.parquet(folder, partitionBy="shard")


def moved_records(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for rows reassigned by the new map."""
    slot = virtual_slot(len(old_map.shards))
    return docs.select(
        "doc_id",
        old_map.shard_of(slot).alias("from_shard"),
        new_map.shard_of(slot).alias("to_shard"),
    ).filter("from_shard != to_shard")


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array expression that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _assign_slots(
    unassigned: list[tuple[int, int]], shard_slots: list[list[tuple[int, int]]]
) -> None:
    load_heap = [
        (sum(size for size, _ in slots), shard)
        for shard, slots in enumerate(shard_slots)
    ]
    heapq.heapify(load_heap)
    for size, slot in reversed(unassigned):
        if size:
            shard_size, shard = load_heap[0]
            heapq.heapreplace(load_heap, (shard_size + size, shard))
        else:
            shard = slot % len(shard_slots)
        bisect.insort(shard_slots[shard], (size, slot))


def _rebalance_shards(
    shard_slots: list[list[tuple[int, int]]], max_imbalance: float
) -> None:
    """Move slots to the least-loaded shard. Terminates because each move reduces the variance."""
    shard_sizes = [sum(size for size, _ in slots) for slots in shard_slots]
    source_shards = set(range(len(shard_slots)))
    while source_shards:
        source = max(source_shards, key=lambda shard: (shard_sizes[shard], shard))
        target = shard_sizes.index(min(shard_sizes))
        imbalance = shard_sizes[source] - shard_sizes[target]
        if imbalance <= max_imbalance:
            return
        candidates = [
            entry for entry in shard_slots[source] if 0 < entry[0] < imbalance
        ]
        if not candidates:
            source_shards.remove(source)
            continue
        entry = min(candidates, key=lambda entry: abs(2 * entry[0] - imbalance))
        shard_slots[source].remove(entry)
        bisect.insort(shard_slots[target], entry)
        shard_sizes[source] -= entry[0]
        shard_sizes[target] += entry[0]
