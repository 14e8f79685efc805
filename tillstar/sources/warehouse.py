"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and a load must never expose a partial sheet or race another load.
Spark therefore always writes to new directories, and a transaction becomes visible only when a small
versioned manifest listing each table's paths is published::

    <root>/_versions/00000007/manifest.json
    <root>/data/<transaction>/<table>-<write>/month=2026-01/part-*.parquet

Publishing is a single directory rename, which is atomic on HDFS, POSIX and hierarchical cloud stores.
On a store without atomic rename, such as S3, run one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date
from threading import Lock
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.bitmaps import bitmap_agg, bitmap_block
from tillstar.functions.dates import format_month
from tillstar.operators.joins import with_shuffle_hint
from tillstar.params import Period
from tillstar.schema import Table
from tillstar.sources.files import HadoopFileSystem, without_wildcards
from tillstar.sources.scratch import ScratchDir

log = logging.getLogger(__name__)
T = TypeVar("T")

MAX_COMMIT_ATTEMPTS = 10

# Approximate number of bitmaps that a delete broadcasts per pass. Each bitmap covers 64 rows of a file.
BITMAPS_PER_PASS = 500_000


class CommitConflict(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


@dataclass
class Manifest:
    """Metadata for one warehouse version.

    ``tables`` holds table definitions; ``marks`` holds high-water marks for allocated ids and applied batches.
    """

    change_id: str = ""
    action: str = ""
    tables: dict[str, dict] = field(default_factory=dict)
    paths: dict[str, list[str]] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> Manifest:
        fields = json.loads(text)
        # Version 0.1 stored only each table's schema. Month-partitioned tables used their only date column.
        for name, ddl in fields.pop("schemas", {}).items():
            columns = dict(column.split(" ") for column in ddl.split(", "))
            is_partitioned = any(
                month_of(path) != "all" for path in fields["paths"][name]
            )
            date_column = next(
                (
                    column
                    for column, dtype in columns.items()
                    if is_partitioned and dtype == "date"
                ),
                None,
            )
            fields.setdefault("tables", {})[name] = asdict(
                Table(name, columns, date_column)
            )
        return cls(**fields)


def month_of(path: str) -> str | None:
    """Return a path's month partition value, or None for attached data, whose months are unknown."""
    _, separator, suffix = path.rpartition("/month=")
    return suffix.partition("/")[0] if separator else None


class Snapshot:
    """A view of all tables as of one manifest, isolated from later commits."""

    def __init__(self, spark: SparkSession, manifest: Manifest, version: int = 0):
        self.spark = spark
        self.manifest = manifest
        self.version = version

    def has(self, table: Table) -> bool:
        return table.name in self.manifest.paths

    def tables(self) -> list[Table]:
        return [Table(**definition) for definition in self.manifest.tables.values()]

    def paths(self, table: Table) -> list[str]:
        return self.manifest.paths.get(table.name, [])

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read a table, filtered to ``period`` if it has a date column. Other months are pruned before listing."""
        if period is None or table.dated_by is None:
            return self.scan(table, self.paths(table))
        start_month = period.start.isoformat()[:7]
        end_month = period.end.isoformat()[:7]
        paths = [
            path
            for path in self.paths(table)
            if start_month <= (month_of(path) or start_month) <= end_month
        ]
        return self.scan(table, paths).filter(period.holds(table.dated_by))

    def paths_near(self, table: Table, df: DataFrame) -> list[str]:
        """Return the paths that may contain the dates in ``df``, or all paths if it lacks the table's date column."""
        paths = self.paths(table)
        if table.dated_by not in df.columns or not any(map(month_of, paths)):
            return paths
        months = {
            month
            for month, in df.select(format_month(table.dated_by)).distinct().collect()
        }
        return [
            path for path in paths if month_of(path) is None or month_of(path) in months
        ]

    def locate(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the key and ``file_path`` of each row that matches ``keys`` on all key columns."""
        if not (paths := self.paths_near(table, keys)):
            return keys.withColumn("file_path", F.lit("")).limit(0)
        key_locations = self.scan(table, paths).select(
            *keys.columns, "_metadata.file_path"
        )
        return key_locations.join(keys, keys.columns, "left_semi")

    def last_date(self, table: Table) -> date | None:
        """Return the table's latest date, scanning only the last month partition and any attached data."""
        last_month = max(filter(None, map(month_of, self.paths(table))), default=None)
        paths = [
            path for path in self.paths(table) if month_of(path) in (None, last_month)
        ]
        return self.scan(table, paths).agg(F.max(table.dated_by)).first()[0]

    def scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], table.ddl).limit(0)
        return self.spark.read.schema(table.ddl).parquet(*map(without_wildcards, paths))

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a Spark SQL query in which ``{name}`` is a stored table or view and ``:name`` is a parameter."""
        dfs = {
            name: self.sql(view_sql)
            for name, view_sql in self.manifest.views.items()
            if f"{{{name}}}" in query
        }
        dfs |= {
            table.name: self.read(table)
            for table in self.tables()
            if f"{{{table.name}}}" in query
        }
        return self.spark.sql(query, args=parameters, **dfs)

    def register_views(self) -> None:
        """Register each table and view as a temporary view, so ``spark.sql`` can query it by name."""
        for name in [*self.manifest.tables, *self.manifest.views]:
            self.sql(f"SELECT * FROM {{{name}}}").createOrReplaceTempView(name)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, base: Snapshot, staging_dir: ScratchDir):
        super().__init__(base.spark, deepcopy(base.manifest), base.version + 1)
        self._folder = staging_dir
        self._paths_lock = Lock()

    def create(self, table: Table) -> None:
        """Register a table definition, preserving any existing rows."""
        self.manifest.tables[table.name] = asdict(table)
        self.manifest.paths.setdefault(table.name, [])

    def attach(self, table: Table, paths: list[str]) -> None:
        """Add existing Parquet data to a table without copying it. The files are never modified."""
        with self._paths_lock:
            self.create(table)
            self.manifest.paths[table.name] = self.paths(table) + paths

    def detach(self, table: Table, paths: list[str]) -> None:
        """Remove paths from a table. The files are retained for readers of earlier snapshots."""
        removed_paths = set(paths)
        with self._paths_lock:
            self.create(table)
            self.manifest.paths[table.name] = [
                path for path in self.paths(table) if path not in removed_paths
            ]

    def truncate(self, table: Table) -> None:
        self.detach(table, self.paths(table))

    def append(
        self, table: Table, df: DataFrame, files: int | None = None, moved: bool = False
    ) -> DataFrame:
        """Append rows in evenly sized files clustered by date or key, and return the rows as written.

        Spark sizes the files unless ``files`` sets their number. Set ``moved`` when the rows come from other files
        of the same table: they add no new entries to its month index, so the index update is skipped.
        """
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )
        sort_columns = _sort_columns(table)
        if files:
            df = df.repartitionByRange(files, *sort_columns, F.xxhash64(*table.columns))
        elif table.keyed_by:
            df = df.repartitionByRange(*sort_columns, F.xxhash64(*table.columns))
        else:
            df = df.hint("rebalance", *sort_columns)
        written_paths = self._write_by_month(table, df)
        if table.listed_by and written_paths and not moved:
            self._list_months(
                table,
                written_paths if self.has(table.month_list) else self.paths(table),
            )
        return self.scan(table, written_paths)

    def _write_by_month(self, table: Table, df: DataFrame) -> list[str]:
        df = df.withColumn(
            "month", format_month(table.dated_by) if table.dated_by else F.lit("all")
        )
        path = self._folder.new_path(table.name)
        df.sortWithinPartitions("month", *_sort_columns(table)).write.partitionBy(
            "month"
        ).parquet(path)
        written_paths = HadoopFileSystem(self.spark, path).children(path)
        self.attach(table, written_paths)
        return written_paths

    def start_month_list(self, table: Table) -> None:
        """Backfill the month index (``month_list``) from all rows of a table that does not have one yet."""
        self._list_months(table, self.paths(table))

    def _list_months(self, table: Table, paths: list[str]) -> None:
        months = self.scan(table, paths).select(
            table.listed_by, format_month(table.dated_by).alias("sale_month")
        )
        indexed_months = with_shuffle_hint(self.read(table.month_list))
        self.append(
            table.month_list,
            months.distinct().join(indexed_months, months.columns, "left_anti"),
        )

    def rewrite(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the files containing any of ``keys`` by applying ``transform`` to all their rows; return the result.

        If the keys include the table's date column, only their month partitions are searched. If they include the
        ``file_path`` from :meth:`locate`, the search is skipped.
        """
        affected_files = self._files_holding(table, keys)
        self._detach_files(table, affected_files)
        return self.append(table, transform(self.scan(table, affected_files)))

    def replace(self, table: Table, keys: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Delete the rows that match ``keys`` on all key columns, and insert ``new_rows``."""
        return self.rewrite(
            table,
            keys,
            lambda df: df.join(keys, keys.columns, "left_anti").unionByName(new_rows),
        )

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all key columns.

        Only key columns are shuffled, to find each matching row's position in its file. The remaining rows of those
        files are rewritten by the task that reads them and keep their layout: attached historical data is not
        partitioned by month.
        """
        self.create(table)
        if not (paths := self.paths_near(table, keys)):
            return
        position_columns = [
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        ]
        matches = (
            self.scan(table, paths)
            .select(*keys.columns, *position_columns)
            .join(keys, keys.columns, "left_semi")
        )
        file_hash = F.xxhash64("_file").alias("_digest")
        block = bitmap_block("_row").alias("_block")
        with ScratchDir(self.spark) as scratch:
            bitmaps = scratch.keep(
                matches.groupBy("_file", block).agg(bitmap_agg("_row").alias("_bits"))
            )
            for files in _batch_files_with_deletes(bitmaps):
                affected_files = list(map(unquote, files))
                deletes = F.broadcast(
                    bitmaps.filter(F.col("_file").isin(files)).select(
                        file_hash, "_block", "_bits"
                    )
                )
                rows = (
                    self.scan(table, affected_files)
                    .select("*", *position_columns)
                    .select("*", file_hash, block)
                )
                joined = rows.join(deletes, ["_digest", "_block"], "left")
                remaining_rows = joined.filter(
                    "bit_get(zeroifnull(_bits), int(_row & 63)) = 0"
                ).select(*table.columns)
                self._detach_files(table, affected_files)
                if month_of(affected_files[0]):
                    self._write_by_month(table, remaining_rows)
                else:
                    remaining_rows.write.parquet(
                        path := self._folder.new_path(table.name)
                    )
                    self.attach(table, [path])

    def upsert(self, table: Table, df: DataFrame, key_columns: list[str]) -> None:
        self.replace(table, df.select(*key_columns), df.select(*table.columns))

    def claim_batch(self, source: str, batch_id: int) -> bool:
        """Mark a source's batch as applied by this transaction. Return False if it was already applied."""
        mark_key = f"batch:{source}"
        if batch_id <= self.manifest.marks.get(mark_key, -1):
            return False
        self.manifest.marks[mark_key] = batch_id
        return True

    def _detach_files(self, table: Table, files: list[str]) -> None:
        parent_dirs = {file.rpartition("/")[0] for file in files}.intersection(
            self.paths(table)
        )
        for parent_dir in sorted(parent_dirs):
            self.attach(
                table, HadoopFileSystem(self.spark, parent_dir).children(parent_dir)
            )
        self.detach(table, [*parent_dirs, *files])

    def _files_holding(self, table: Table, keys: DataFrame) -> list[str]:
        locations = (
            keys
            if "file_path" in keys.columns and "file_path" not in table.columns
            else self.locate(table, keys)
        )
        # Safe to collect: one row per file, no larger than the file listing Spark holds to plan the scan.
        file_rows = locations.select("file_path").distinct().collect()
        return [unquote(row.file_path) for row in file_rows]


def _sort_columns(table: Table) -> list[str]:
    return [column for column in (table.dated_by, table.keyed_by) if column]


def _batch_files_with_deletes(bitmaps: DataFrame) -> Iterator[list[str]]:
    """Yield files with deletes in batches of about ``BITMAPS_PER_PASS`` bitmaps, batching attached files separately."""
    batches: dict[tuple[bool, int], list[str]] = {}
    cumulative_count = 0
    # Safe to collect: one row per file, no larger than the file listing Spark holds to plan the scan.
    for file, count in sorted(bitmaps.groupBy("_file").count().collect()):
        batches.setdefault(
            (month_of(file) is None, cumulative_count // BITMAPS_PER_PASS), []
        ).append(file)
        cumulative_count += count
    yield from batches.values()


class Warehouse:
    """The versioned tables under ``root``. A directory that does not exist yet is an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self._latest_version() if version is None else version
        return Snapshot(
            self.spark, self._manifest(version) if version else Manifest(), version
        )

    def commit(self, action: str, operation: Callable[[Transaction], T]) -> T:
        """Run ``operation`` on the latest snapshot, commit its changes atomically and return its result.

        Uses optimistic concurrency: if another writer commits first, the changes are discarded and
        the operation is retried on the newer snapshot, so concurrent transactions are serializable.
        """
        for _ in range(MAX_COMMIT_ATTEMPTS):
            base = self.snapshot()
            staging_dir = ScratchDir(self.spark, f"{self.root}/data")
            txn = Transaction(base, staging_dir)
            try:
                result = operation(txn)
            except Exception:
                staging_dir.remove()
                raise
            if txn.manifest == base.manifest:
                staging_dir.remove()
                return result
            if self._publish(txn, action):
                log.info(
                    "%s: published version %d of %s", action, txn.version, self.root
                )
                return result
            staging_dir.remove()
            log.info(
                "%s: another writer published version %d first; trying again",
                action,
                txn.version,
            )
        raise CommitConflict(f"{action}: gave up after {MAX_COMMIT_ATTEMPTS} attempts")

    def _publish(self, txn: Transaction, action: str) -> bool:
        manifest = txn.manifest
        manifest.action, manifest.change_id = action, uuid4().hex
        with ScratchDir(self.spark, f"{self.root}/_versions") as staging_dir:
            staging_path = staging_dir.new_path("draft")
            self._files.write_text(
                f"{staging_path}/manifest.json", json.dumps(asdict(manifest), indent=1)
            )
            self._files.try_move(staging_path, self._version_folder(txn.version))
        # Renaming onto an existing version either fails or nests inside it, and never overwrites its manifest.
        # File systems report these cases differently, so read the manifest back to see which writer won.
        return self._manifest(txn.version).change_id == manifest.change_id

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._version_folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _manifest(self, version: int) -> Manifest:
        return Manifest.parse(
            self._files.read_text(f"{self._version_folder(version)}/manifest.json")
        )

    def _version_folder(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}"
