"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate batch size for transferring small files between Python and Spark.
CONTENT_BATCH_BYTES = 2 << 20


class HadoopFileSystem:
    """Metadata operations on the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.system.makeQualified(self.path(path)).toString()

    def task_uri(self, path: str) -> str:
        """Return the URI that PyArrow uses for a path on executors, mapping Hadoop's s3a scheme to s3."""
        return re.sub("^s3a:", "s3:", quote(self.qualified(path), safe=":/@"))

    def folder_of(self, path: str) -> str:
        """Return the fully qualified path of a directory, or of a file's parent directory."""
        return (
            self.qualified(path)
            if self.system.isDirectory(self.path(path))
            else self.qualified(f"{path}/..")
        )

    def exists(self, path: str) -> bool:
        return self.system.exists(self.path(path))

    def children(self, path: str) -> list[str]:
        """List a directory, excluding hidden and marker files. Listing a file returns the file itself."""
        child_paths = [
            status.getPath().toString()
            for status in self.system.listStatus(self.path(path))
        ]
        return sorted(
            child
            for child in child_paths
            if not child.rpartition("/")[2].startswith(("_", "."))
        )

    def make_folder(self, path: str) -> None:
        self.system.mkdirs(self.path(path))

    def try_move(self, source: str, target: str) -> bool:
        return self.system.rename(self.path(source), self.path(target))

    def move(self, source: str, target: str) -> None:
        if not self.try_move(source, target):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self.system.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self.system.create(self.path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def require_path(spark: SparkSession, path: str) -> None:
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"input not found: {path}")


def without_wildcards(path: str) -> str:
    """Escape glob characters, since Spark's readers treat a path like ``Sales [Jan].xlsx`` as a pattern."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def write_binary_files(df: DataFrame, base_dir: str) -> DataFrame:
    """Lazily write each row's binary ``content`` to ``<base_dir>/<location>``, returning the rows without it.

    Executors write to a hidden temporary file and then rename it, so a failed task leaves no partial output file.
    """
    fs = HadoopFileSystem(df.sparkSession, base_dir)
    fs.make_folder(base_dir)
    uri = fs.task_uri(base_dir)

    def write_partition(batches):
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        arrow_fs, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/.{uuid4().hex}"
        for batch in batches:
            for location, content in zip(
                batch["location"].to_pylist(), batch["content"]
            ):
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                if "/" in location:
                    arrow_fs.create_dir(f"{base_path}/{location.rpartition('/')[0]}")
                arrow_fs.move(temp_path, f"{base_path}/{location}")
            yield batch.drop_columns("content")

    return df.mapInArrow(write_partition, df.drop("content").schema)


def read_binary_files(df: DataFrame, base_dir: str) -> DataFrame:
    """Add the binary ``content`` of ``<base_dir>/<location>``, or null if it is missing. No other files are opened."""
    uri = HadoopFileSystem(df.sparkSession, base_dir).task_uri(base_dir)

    def read_partition(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        arrow_fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, location in enumerate(batch["location"].to_pylist(), 1):
                try:
                    with arrow_fs.open_input_file(f"{base_path}/{location}") as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                except FileNotFoundError:
                    contents.append(None)
                if buffered_bytes >= CONTENT_BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return df.mapInArrow(
        read_partition, df.withColumn("content", F.lit(None).cast("binary")).schema
    )


def list_entries(dirs_df: DataFrame, base_dir: str, recursive: bool) -> DataFrame:
    """List each ``<base_dir>/<location>`` as rows of ``location``, ``is_folder``, ``modified_ns`` and ``size``.

    Unlike Spark's file listing, this includes empty files and names that start with ``_`` or ``.``.
    """
    uri = HadoopFileSystem(dirs_df.sparkSession, base_dir).task_uri(base_dir)

    def list_directories(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileSystem, FileType

        arrow_fs, base_path = FileSystem.from_uri(uri)
        for location in (
            location for batch in batches for location in batch["location"].to_pylist()
        ):
            if entries := arrow_fs.get_file_info(
                FileSelector(f"{base_path}/{location}".rstrip("/"), True, recursive)
            ):
                yield pa.record_batch(
                    {
                        "location": [
                            entry.path[len(base_path) + 1 :] for entry in entries
                        ],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in entries
                        ],
                        "modified_ns": [entry.mtime_ns or 0 for entry in entries],
                        "size": [entry.size or 0 for entry in entries],
                    }
                )

    return dirs_df.mapInArrow(
        list_directories,
        "location string, is_folder boolean, modified_ns bigint, size bigint",
    )
