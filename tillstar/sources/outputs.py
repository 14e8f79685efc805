"""Publish reports as Parquet, CSV or JSON directories or as workbooks, for consumers outside the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.params import ParameterError
from tillstar.session import run_concurrently
from tillstar.sources.files import HadoopFileSystem, without_wildcards
from tillstar.sources.scratch import ScratchDir, new_shared_path
from tillstar.sources.workbook_reports import read_workbook, write_workbook

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json")

# Standard CSV that round-trips any string. Spark's defaults trim whitespace and escape with backslashes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Keeps files small enough to open in a spreadsheet, and lets them be read back in parallel.
    "maxRecordsPerFile": 1_000_000,
}


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, report_name: str
) -> str:
    """Return a report's path under ``output_dir``, defaulting to a new ``outputs`` path in the shared directory."""
    return (
        f"{output_dir or new_shared_path(spark, 'report') + '/outputs'}/{report_name}"
    )


@contextmanager
def new_issue(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds.

    On failure, the previous version is left unchanged. On success, it is archived under the sibling
    ``_superseded`` directory rather than deleted, since it may already have been distributed.
    """
    fs = HadoopFileSystem(spark, folder)
    parent_dir, _, name = fs.qualified(folder).rpartition("/")
    with ScratchDir(spark, f"{parent_dir}/_drafts") as staging_dir:
        staging_path = staging_dir.new_path("issue")
        yield staging_path
        if fs.exists(folder):
            archive_dir = (
                f"{parent_dir}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
            )
            fs.make_folder(archive_dir)
            fs.move(folder, f"{archive_dir}/{name}")
        fs.move(staging_path, folder)
    log.info("published %s", folder)


def write_table(
    frame: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write a DataFrame to a path that must not already exist."""
    if file_format not in FORMATS:
        raise ParameterError(
            f"format must be one of {', '.join(FORMATS)}, got {file_format!r}"
        )
    frame.write.save(
        path,
        file_format,
        partitionBy=partition_by,
        **(_CSV_OPTIONS if file_format == "csv" else {}),
    )


def read_output_table(
    frame: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read back the output of :func:`write_table` using the schema of ``frame``."""
    # Use a null marker that no cell can match, so an unquoted empty cell is null and "" stays an empty string.
    options = (
        _CSV_OPTIONS | {"multiLine": True, "nullValue": uuid4().hex}
        if file_format == "csv"
        else {}
    )
    output_df = frame.sparkSession.read.load(
        without_wildcards(path), file_format, frame.schema, **options
    )
    return output_df.select(*frame.columns)


def publish_table(
    frame: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Publish a DataFrame as the new version of ``folder`` and read it back."""
    with new_issue(frame.sparkSession, folder) as staging_path:
        write_table(frame, staging_path, file_format, partition_by)
    return read_output_table(frame, folder, file_format)


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, file_format: str
) -> dict[str, DataFrame]:
    """Publish named tables together as the new version of ``folder`` and read them back.

    Each table becomes a subdirectory or, for ``xlsx``, a sheet in a workbook named after the directory.
    """
    if file_format == "xlsx":
        with new_issue(spark, folder) as staging_path:
            write_workbook(tables, staging_path, name=folder.rpartition("/")[2])
        return read_workbook(tables, folder)
    with new_issue(spark, folder) as staging_path:
        run_concurrently(
            spark,
            [
                partial(
                    write_table, tables[name], f"{staging_path}/{name}", file_format
                )
                for name in tables
            ],
        )
    return {
        name: read_output_table(df, f"{folder}/{name}", file_format)
        for name, df in tables.items()
    }
