"""Parquet tables updated in numbered batches, with atomic and idempotent commits."""

import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import HadoopFiles

MergeFn = Callable[[DataFrame], DataFrame]


def latest_per_key(*keys: str) -> MergeFn:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _batch DESC) AS _age"
        return df.selectExpr("*", rank_expr).filter("_age = 1").drop("_age")

    return deduplicate


class _Commit(NamedTuple):
    """A table snapshot after one batch: its folders, oldest first, each with its batch count."""

    folders: dict[str, int]
    added: str
    schema: dict[str, Any]


class BatchTable:
    """A merge-on-read table stored as one Parquet folder per batch.

    Each batch writes only its own rows to a new folder, followed by a small commit file listing the
    table's folders. Readers use the latest commit file, so partially written batches are never
    visible, and replayed batches are detected and skipped. Nothing is ever deleted; a retention
    policy can clean up folders that no required commit references.

    The table supports one writer at a time, and batch ids must increase.

    Args:
        merge_fn: Merges the union of several batches, tagged with ``_batch``, into the table's
            rows. Each individual batch must already be in merged form. If None, all rows are kept.
        fan_in: Whenever this many folders have the same batch count, they are compacted into one,
            so read and write amplification grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFn | None = None,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._files = HadoopFiles(spark)
        self._path = path
        self._fold = merge_fn
        self._fan_in = fan_in

    def batches(self) -> list[int]:
        """Return the committed batch ids, oldest first."""
        commits = self._files.entries(f"{self._path}/commits")
        return sorted(int(commit.name.removesuffix(".json")) for commit in commits)

    def newest_batch(self) -> int:
        """Return the id of the latest committed batch."""
        batch_ids = self.batches()
        if not batch_ids:
            raise LookupError(f"nothing has been committed to {self._path}")
        return batch_ids[-1]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._files.exists(self._commit_path(batch_id))

    def read(self, batch_id: int | None = None, folded: bool = True) -> DataFrame:
        """Read the table as of a committed batch, by default the latest.

        Callers that merge partial aggregates themselves can skip the merge with ``folded=False``.
        """
        commit = self._read_commit(
            self.newest_batch() if batch_id is None else batch_id
        )
        return self._load(list(commit.folders), commit.schema, folded)

    def read_before(self, batch_id: int, folded: bool = True) -> DataFrame | None:
        """Read the snapshot before this batch, even on replay. Return None if there is none."""
        previous_id = self._previous(batch_id)
        return None if previous_id is None else self.read(previous_id, folded)

    def added_by(self, batch_id: int) -> DataFrame:
        """Read the rows added by one committed batch."""
        commit = self._read_commit(batch_id)
        return self._load([commit.added], commit.schema)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        previous_id = self._previous(batch_id)
        self._commit(
            batch_id,
            df,
            {} if previous_id is None else self._read_commit(previous_id).folders,
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with a batch's rows, unless the batch is already committed."""
        self._commit(batch_id, df, {})

    def _previous(self, batch_id: int) -> int | None:
        # Streaming batch ids are consecutive, so this check avoids listing a long commit history.
        if self.has(batch_id - 1):
            return batch_id - 1
        return max(
            (other_id for other_id in self.batches() if other_id < batch_id),
            default=None,
        )

    def _commit_path(self, batch_id: int) -> str:
        return f"{self._path}/commits/{batch_id}.json"

    def _read_commit(self, batch_id: int) -> _Commit:
        if not self.has(batch_id):
            raise LookupError(
                f"batch {batch_id} has not been committed to {self._path}"
            )
        return _Commit(**self._files.read_json(self._commit_path(batch_id)))

    def _commit(
        self, batch_id: int, df: DataFrame, existing_folders: dict[str, int]
    ) -> None:
        if self.has(batch_id):
            return
        if not self.has(batch_id - 1) and any(
            other_id > batch_id for other_id in self.batches()
        ):
            raise ValueError(f"{self._path} has a batch that comes after {batch_id}")
        schema = df.schema.jsonValue()
        new_folder = self._write(batch_id, df)
        folders = {**existing_folders, new_folder: 1}
        n_batches = 1
        while (
            len(to_compact := [name for name in folders if folders[name] == n_batches])
            >= self._fan_in
        ):
            n_batches = sum(folders.pop(name) for name in to_compact)
            folders[self._write(batch_id, self._load(to_compact, schema))] = n_batches
        self._files.create_json(
            self._commit_path(batch_id), _Commit(folders, new_folder, schema)._asdict()
        )

    def _write(self, batch_id: int, df: DataFrame) -> str:
        folder = f"data/{batch_id}-{uuid.uuid4().hex}"
        df.selectExpr("*", f"{batch_id}L AS _batch").write.parquet(
            f"{self._path}/{folder}"
        )
        return folder

    def _load(
        self, folders: Sequence[str], schema: dict, folded: bool = True
    ) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(schema).add("_batch", "long")
        )
        df = reader.parquet(*(f"{self._path}/{folder}" for folder in folders))
        if folded and self._fold and len(folders) > 1:
            df = self._fold(df)
        return df.drop("_batch")
