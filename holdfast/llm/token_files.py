"""Binary token files for training: a flat array of token ids with Elias-Fano document boundaries.

File layout (all values little-endian):

1. the concatenated token ids, as 16-bit integers if the vocabulary fits, otherwise 32-bit;
2. each document's start offset, followed by the final end offset, Elias-Fano encoded;
3. each ``doc_id`` relative to the first, Elias-Fano encoded;
4. a footer: the first ``doc_id``, the three section sizes, the token id size, and ``MAGIC``.

Token ids can therefore be memory-mapped from byte 0, and the index takes about two bytes per
document. An output folder contains the token files and ``manifest``, a Parquet table listing each
file and its global token offset (``start``). Each task attempt writes uniquely named files, and
only files in the manifest are committed, so orphan files from a lost executor are harmless.
"""

import bisect
import struct
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm import elias_fano
from holdfast.llm.corpus import select_text_bytes, slices
from holdfast.llm.encoding import Encoder
from holdfast.llm.words import sizes_to_offsets
from holdfast.operators.ranks import running_totals
from holdfast.sources.files import HadoopFiles
from holdfast.sources.scratch import materialize

MAGIC = b"EFTOKEN1"
TOKENS_PER_FILE = 2**27
DOCUMENTS_PER_FILE = 2**20
TOKENS_PER_READ = 2**20

_FOOTER = "<qQIIB8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_MANIFEST_SCHEMA = """
    file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, index_bytes long
"""


class TokenFile:
    """Random-access reader for a token file. Only the encoded index is held in memory."""

    def __init__(self, path: str):
        fs, fs_path = _locate(path)
        self._file = fs.open_input_file(fs_path)
        footer = self._file.read_at(
            _FOOTER_SIZE, max(self._file.size() - _FOOTER_SIZE, 0)
        )
        if len(footer) < _FOOTER_SIZE or not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a complete token file")
        self._first_id, *sizes, _ = struct.unpack(_FOOTER, footer)
        tokens_size, offsets_size, doc_ids_size, bytes_per_token = sizes
        index = self._file.read_at(offsets_size + doc_ids_size, tokens_size)
        self.offsets = elias_fano.EliasFano(index[:offsets_size])
        self._doc_ids = elias_fano.EliasFano(index[offsets_size:])
        self._dtype = np.dtype(f"<u{bytes_per_token}")

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._doc_ids)

    def doc_ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the ``doc_id`` values for document indices in ``[start_doc, end_doc)``."""
        return (
            self._doc_ids.values(start_doc, end_doc) + np.uint64(self._first_id % 2**64)
        ).view(np.int64)

    def tokens(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the concatenated token ids for document indices in ``[start_doc, end_doc)``."""
        start_byte, end_byte = (
            self.offsets[i] * self._dtype.itemsize for i in (start_doc, end_doc)
        )
        return np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), self._dtype
        )

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        doc_index = bisect.bisect_left(self._doc_ids, doc_id - self._first_id)
        if (
            doc_index == len(self)
            or self._doc_ids[doc_index] != doc_id - self._first_id
        ):
            raise KeyError(doc_id)
        return self.tokens(doc_index, doc_index + 1)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and write tokens in ascending ``doc_id`` order.

    Null or empty text produces only the EOS token. Rows with a null id are dropped. Rows with a
    duplicate id are all written, ordered by text hash. Empty input produces an empty manifest.

    Args:
        folder: A shared folder with no existing manifest, on a file system accessible to PyArrow.
        tokenizer_file: A ``tokenizers`` JSON file. Only needs to be readable on the driver.
        tokens_per_file: The token count at which a task rolls over to a new file.

    Returns:
        The manifest.
    """
    spark = docs.sparkSession
    if HadoopFiles(spark).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        writer = None
        n_files = 0
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], dtype)
        for texts, rows in slices(batches):
            if writer is None:
                name = f"tokens-{rows['part'][0].as_py():07}-{n_files:05}-{uuid.uuid4().hex}.bin"
                writer = _TokenFileWriter(folder, name, dtype)
                n_files = n_files + 1
            token_ids, lengths = state["encoder"].encode(texts)
            writer.add(
                rows["doc_id"].to_numpy(),
                np.insert(token_ids, lengths.cumsum(), eos_id),
                lengths + 1,
            )
            if (
                writer.n_tokens >= tokens_per_file
                or writer.n_docs >= DOCUMENTS_PER_FILE
            ):
                yield writer.finish()
                writer = None
        if writer:
            yield writer.finish()

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_docs = (
        select_text_bytes(docs)
        .dropna()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    file_stats = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    file_stats = materialize(file_stats, "token-files")
    manifest = running_totals(file_stats, [], [F.col("file")], {"tokens": "n_tokens"})
    manifest = manifest.selectExpr(
        *file_stats.columns, "tokens_so_far - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` contains the token ids, including EOS, as little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenFile(f"{folder}/{entry['file']}") as file:
                    yield from _read_document_batches(file, entry["start"])

    files = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    files = files.repartitionByRange(max(files.count(), 1), "start")
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class _TokenFileWriter:
    """Streams token ids to a file, keeping only document ids and lengths in memory."""

    def __init__(self, folder: str, name: str, dtype: np.dtype):
        fs, fs_path = _locate(folder)
        fs.create_dir(fs_path)
        self._stream = fs.open_output_stream(f"{fs_path}/{name}")
        self._name = name
        self._dtype = dtype
        self._doc_ids = []
        self._sizes = []
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._stream.write(token_ids)
        self._doc_ids.append(doc_ids.copy())
        self._sizes.append(lengths)
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> pa.RecordBatch:
        """Write the index and footer, close the file, and return its manifest entry."""
        doc_ids = np.concatenate(self._doc_ids)
        encoded_offsets = elias_fano.encode(
            sizes_to_offsets(np.concatenate(self._sizes))
        )
        encoded_doc_ids = elias_fano.encode((doc_ids - doc_ids[0]).view(np.uint64))
        bytes_per_token = self._dtype.itemsize
        sizes = (
            self.n_tokens * bytes_per_token,
            len(encoded_offsets),
            len(encoded_doc_ids),
            bytes_per_token,
        )
        with self._stream:
            self._stream.write(
                encoded_offsets
                + encoded_doc_ids
                + struct.pack(_FOOTER, doc_ids[0], *sizes, MAGIC)
            )
        return pa.record_batch(
            {
                "file": [self._name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_docs": [self.n_docs],
                "n_tokens": [self.n_tokens],
                "index_bytes": [len(encoded_offsets) + len(encoded_doc_ids)],
            }
        )


def _read_document_batches(
    file: TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    start_doc = 0
    while start_doc < len(file):
        target_offset = file.offsets[start_doc] + TOKENS_PER_READ
        end_doc = bisect.bisect_left(
            file.offsets, target_offset, start_doc + 1, len(file)
        )
        offsets = file.offsets.values(start_doc, end_doc + 1).astype(np.int64)
        doc_tokens = np.split(
            file.tokens(start_doc, end_doc).astype("<u4"), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids(start_doc, end_doc),
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [token_ids.tobytes() for token_ids in doc_tokens],
            }
        )
        start_doc = end_doc


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a path to a PyArrow file system and a path within it.

    Hadoop does not escape ``file:`` paths, so they cannot be parsed as URIs.
    """
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)
