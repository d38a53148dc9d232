"""File and directory operations on any file system Spark can read: local, HDFS or an object store."""

import os
from collections.abc import Iterator, Mapping
from posixpath import basename, dirname
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession


def task_file_system(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a :meth:`FileSystem.qualified` path to a PyArrow file system and path, for use inside Spark tasks."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_open_to_tasks(self, path: str) -> bool:
        """Return whether :func:`task_file_system` is guaranteed to have access to ``path``.

        Object stores are excluded because their credentials are only available to Hadoop.
        """
        if self._fs.getUri().getScheme() not in ("file", "hdfs"):
            return False
        try:
            task_file_system(self.qualified(path))
        except (pa.ArrowException, OSError):
            return False
        return True

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def visible_below(self, directory: str, depth: int = 1) -> list[str]:
        """List relative paths exactly ``depth`` levels below a directory, skipping hidden (``_``, ``.``) entries."""
        names = [
            name for name in self.names_in(directory) if not name.startswith(("_", "."))
        ]
        if depth == 1:
            return names
        return [
            f"{name}/{path}"
            for name in names
            for path in self.visible_below(f"{directory}/{name}", depth - 1)
        ]

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories as needed. Fails if ``target`` already exists."""
        self.make_folder(dirname(target))
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def duplicate(self, targets_by_source: Mapping[str, str]) -> None:
        """Hard-link each source file to its target path, falling back to a copy in a Spark task."""
        pairs = [
            (self.qualified(source), self.qualified(target))
            for source, target in targets_by_source.items()
        ]
        if to_copy := [
            pair
            for pair in pairs
            if not (self._is_local() and _linked(*map(_strip_file_scheme, pair)))
        ]:
            paths_df = self._spark.createDataFrame(to_copy, "path string, copy string")
            paths_df.mapInArrow(_copy_files, paths_df.schema).write.format("noop").mode(
                "append"
            ).save()

    def replace(self, source: str, target: str, backup: str) -> None:
        """Atomically replace ``target`` with ``source``. Requires a :meth:`duplicate` of ``target`` at ``backup``."""
        if not self.exists(backup):
            raise OSError(f"replacing {target} would lose it")
        if self._is_local():
            source, target, backup = (
                _strip_file_scheme(self.qualified(path))
                for path in (source, target, backup)
            )
            # Move the old checksum file, or Hadoop would validate the new file against it.
            if os.path.exists(_checksum_path(target)):
                os.rename(_checksum_path(target), _checksum_path(backup))
            os.replace(source, target)
            return
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(source), self._path(target), options)

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch or staging directory created by this application."""
        self._fs.delete(self._path(directory), True)

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"


def _strip_file_scheme(qualified_path: str) -> str:
    return qualified_path.removeprefix("file:")


def _linked(source: str, target: str) -> bool:
    """Try to create a hard link and return whether it succeeded. Some mounted file systems do not support them."""
    os.makedirs(dirname(target), exist_ok=True)
    try:
        os.link(source, target)
    except OSError:
        return False
    return True


def _checksum_path(path: str) -> str:
    return f"{dirname(path)}/.{basename(path)}.crc"


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            (fs, source), (_, target) = map(task_file_system, pair.values())
            fs.create_dir(dirname(target))
            fs.copy_file(source, target)
        yield batch
