"""Scratch space for intermediate tables, in the shared folder named by ``spark.checkpoint.dir``.

A result that is needed twice is written as Parquet rather than cached. A written table survives the
loss of executors, cuts the lineage, is read column by column, and has a known size, so that Spark
broadcasts it only when it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import HadoopFileSystem, without_wildcards


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillstar/{prefix}-{uuid4().hex}"


class ScratchDir:
    """A uniquely named temporary directory, by default under the shared directory, deleted on context exit.

    This is the only place where the library deletes anything, and it can only delete the directory
    whose name it generated.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self._spark = spark
        self._folder = (
            f"{parent_dir}/{uuid4().hex}"
            if parent_dir
            else new_shared_path(spark, "scratch")
        )

    def new_path(self, prefix: str) -> str:
        return f"{self._folder}/{prefix}-{uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet in this directory and read it back."""
        path = self.new_path("table")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(without_wildcards(path))

    def remove(self) -> None:
        fs = HadoopFileSystem(self._spark, self._folder)
        fs.system.delete(fs.path(self._folder), True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


_active_scratch_dir: ContextVar[ScratchDir | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables of all jobs started inside the block.

    Jobs return lazy DataFrames backed by these tables, so only the caller knows when cleanup is safe: consume
    or save results inside the block. Outside a scope, the tables remain until the shared directory is cleared.
    """
    with ScratchDir(spark) as scratch:
        token = _active_scratch_dir.set(scratch)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


def get_current_scratch_dir(spark: SparkSession) -> ScratchDir:
    """Return the active scope's scratch directory, or a new one, for tables that back lazy results."""
    return _active_scratch_dir.get() or ScratchDir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to the current scratch directory and reading it back."""
    return get_current_scratch_dir(df.sparkSession).keep(df)
