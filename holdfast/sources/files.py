"""List folders and manage small control files on any file system that Spark can access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    path: str
    name: str
    is_folder: bool
    size: int


class HadoopFiles:
    """A Hadoop FileSystem wrapper that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str) -> Any:
        return getattr(self._jvm, class_name)

    @cached_property
    def _codecs(self) -> Any:
        return self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._conf
        )

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entries = []
        for status in fs.listStatus(hadoop_path):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.startswith((".", "_")):
                entries.append(
                    FileEntry(path, name, status.isDirectory(), status.getLen())
                )
        return sorted(entries)

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open an optionally compressed UTF-8 file and yield a lazy iterator over its lines."""
        fs, hadoop_path = self._locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )
        stream_reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            yield (f"{line}\n" for line in iter(reader.readLine, None))

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        with self.lines(path) as lines:
            return json.loads("".join(lines))

    def create_json(self, path: str, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"could not rename {source} to {target}")

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        self.remove_at_exit(path)
        return path

    def remove_at_exit(self, folder: str) -> None:
        """Mark a folder for deletion on exit. Use only for folders this application just created."""
        fs, hadoop_path = self._locate(folder)
        fs.deleteOnExit(hadoop_path)
