"""File discovery for an inbox, the landing directory for delivered files.

The *deliveries* manifest records the origin and arrival time of each file, in the columns ``location``
(the path relative to the inbox), ``upload_id``, ``source_path`` and ``received_at``. A file transfer
service usually provides it. Otherwise, it is built from the directory listing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cells import find_missing_headers
from tillstar.operators.joins import with_shuffle_hint
from tillstar.schema import FIRST_DATA_ROW, ROW_KEY, SHEET_HEADERS, UPLOADS
from tillstar.session import clone_session, get_shuffle_partitions
from tillstar.sources.files import (
    HadoopFileSystem,
    list_entries,
    read_binary_files,
    require_path,
    without_wildcards,
    write_binary_files,
)
from tillstar.sources.scratch import ScratchDir, materialize
from tillstar.sources.tables import Sheets

DELIVERY_COLUMNS = ["location", "upload_id", "source_path", "received_at"]

# Prepended to each path segment when copying a hidden file, so that Spark reads the copy.
_VISIBLE_FILE_PREFIX = "x"


class Inbox:
    """A single file or a recursively listed directory, filtered case-insensitively by ``suffixes``.

    A missing inbox is an error; an empty one is not. Files are listed before any contents are read, so a file
    that arrives in between is picked up by the next run instead of being rejected as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        suffixes: Sequence[str],
        scratch: ScratchDir,
        deliveries: DataFrame | None = None,
    ):
        require_path(spark, input_path)
        self._spark = spark
        self._input_path = input_path
        self._suffixes = suffixes
        self._scratch = scratch
        self.folder = HadoopFileSystem(spark, input_path).folder_of(input_path)
        matches_suffix = F.exists(
            F.lit(list(suffixes)), lambda suffix: F.lower("location").endswith(suffix)
        )
        self.deliveries = (
            scratch.keep(self._listing()) if deliveries is None else deliveries
        ).filter(matches_suffix)

    def spread(self, deliveries: DataFrame) -> DataFrame:
        """Repartition deliveries by ``location`` to parallelize per-file I/O."""
        return deliveries.repartition(get_shuffle_partitions(self._spark), "location")

    def scan(self, file_format: str, **options: object) -> tuple[DataFrame, Column]:
        """Scan all files with a Spark reader, returning the DataFrame and an expression for each row's ``location``.

        The scan uses a separate session, so materialize the result before joining it with other DataFrames.
        """
        # By default Spark packs at most 32 files into a task, and most sheets are only a few kilobytes.
        reader = clone_session(
            self._spark, {"spark.sql.files.openCostInBytes": "64k"}
        ).read
        suffix_globs = (
            "".join(f"[{char}{char.upper()}]" for char in suffix)
            for suffix in self._suffixes
        )
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{{{','.join(suffix_globs)}}}"
        )
        paths = [self._input_path]
        location = _relative_path(self.folder)
        if copies_dir := self._visible_copies:
            is_copy = F.col("_metadata.file_path").contains(
                copies_dir.rpartition("/")[2]
            )
            original_location = F.regexp_replace(
                _relative_path(copies_dir), f"(^|/){_VISIBLE_FILE_PREFIX}", "$1"
            )
            paths = [*paths, copies_dir]
            location = F.when(is_copy, original_location).otherwise(location)
        return (
            reader.load(list(map(without_wildcards, paths)), file_format, **options),
            location,
        )

    def _listing(self) -> DataFrame:
        """List files as deliveries, using mtime as ``received_at`` and a stable hash of path, mtime and size as the ID."""
        top_level_df = self._scratch.keep(
            list_entries(
                self._spark.sql("SELECT '' AS location"), self.folder, recursive=False
            )
        )
        if (
            HadoopFileSystem(self._spark, self.folder).qualified(self._input_path)
            == self.folder
        ):
            entries_df = top_level_df.union(
                list_entries(
                    self.spread(top_level_df.filter("is_folder")),
                    self.folder,
                    recursive=True,
                )
            )
        else:
            entries_df = top_level_df.filter(
                F.col("location") == self._input_path.rpartition("/")[2]
            )
        source_path = F.concat(F.lit(f"{self.folder}/"), "location")
        return entries_df.filter("NOT is_folder").select(
            "location",
            F.xxhash64(source_path, "modified_ns", "size").alias("upload_id"),
            source_path.alias("source_path"),
            F.timestamp_micros(F.expr("modified_ns DIV 1000")).alias("received_at"),
        )

    @cached_property
    def _visible_copies(self) -> str | None:
        """Copy the hidden files that Spark's readers skip to a scratch directory; return it, or None if there are none."""
        hidden_df = self.deliveries.filter(F.col("location").rlike("(^|/)[._]")).select(
            "location"
        )
        if hidden_df.isEmpty():
            return None
        copies_dir = self._scratch.new_path("copies")
        prefixed_location = F.regexp_replace(
            "location", "^|/", f"$0{_VISIBLE_FILE_PREFIX}"
        )
        contents_df = (
            read_binary_files(self.spread(hidden_df), self.folder)
            .dropna()
            .withColumn("location", prefixed_location)
        )
        self._scratch.keep(write_binary_files(contents_df, copies_dir))
        return HadoopFileSystem(self._spark, copies_dir).qualified(copies_dir)


def _relative_path(base_dir: str) -> Column:
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]*/){{{base_dir.count('/') + 1}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def map_columns_by_header(
    records_df: DataFrame, deliveries: DataFrame, scratch: ScratchDir
) -> Sheets:
    """Build sheets from records with ``location``, ``source_row_number``, ``cells`` and ``damage`` columns.

    Each file's cells are mapped by its own header (record 1), using the first occurrence of a duplicate name.
    A file missing a required header is listed as an upload but produces no rows. Empty and missing cells
    are null. A file's ``damage`` is taken from its first corrupt record.
    """
    is_data_row = F.col("source_row_number") >= FIRST_DATA_ROW
    is_corrupt = F.isnotnull("damage")
    files_df = (
        records_df.filter(~is_data_row | is_corrupt)
        .groupBy("location")
        .agg(
            F.max(F.when(~is_data_row, F.col("cells"))).alias("cells"),
            F.min_by("damage", F.when(is_corrupt, F.col("source_row_number"))).alias(
                "damage"
            ),
        )
    )
    header_cells = F.coalesce("cells", F.array()).alias("header_cells")
    uploads_df = deliveries.join(with_shuffle_hint(files_df), "location", "left")
    uploads_df = scratch.keep(
        uploads_df.select(*DELIVERY_COLUMNS, header_cells, "damage")
    )

    column_indexes = [
        (F.array_position("header_cells", header) - 1).cast("int").alias(col_name)
        for header, col_name in SHEET_HEADERS.items()
    ]
    layouts_df = uploads_df.filter(
        F.size(find_missing_headers("header_cells")) == 0
    ).select("location", "upload_id", *column_indexes)
    mapped_columns = [
        F.nullif(F.get("cells", col_name), F.lit("")).alias(col_name)
        for col_name in SHEET_HEADERS.values()
    ]
    rows_df = (
        records_df.filter(is_data_row)
        .join(layouts_df, "location")
        .select(*ROW_KEY, *mapped_columns)
    )
    return Sheets(uploads_df.select(*UPLOADS.columns), rows_df)


def write_inbox_files(
    files_df: DataFrame, inbox_dir: str, suffix: Column | str
) -> DataFrame:
    """Write each row's binary ``content`` unchanged to a file in ``inbox_dir`` and return the deliveries.

    Files are named by ``upload_id``, since source paths can collide or be invalid on this file system.
    """
    with_location_df = files_df.withColumn(
        "location", F.concat(F.col("upload_id").cast("string"), F.lit(suffix))
    )
    return materialize(
        write_binary_files(
            with_location_df.select(*DELIVERY_COLUMNS, "content"), inbox_dir
        )
    )
