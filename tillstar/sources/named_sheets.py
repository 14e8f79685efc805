"""Read sheets from formats with named fields: JSON Lines and Parquet.

Neither format has a header row, but records are still numbered from 2 so that a sheet has the same
source keys in every format.

Files are divided into splits (byte ranges or row groups), which tasks read with PyArrow. Spark's built-in readers
would list every file on the driver, and take longer to open a small sheet than to read it.
"""

from __future__ import annotations

import json
from contextlib import suppress
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillstar.functions.dates import format_utc_timestamp
from tillstar.operators.joins import skew_safe_join
from tillstar.schema import FIRST_DATA_ROW, SHEET_HEADERS
from tillstar.session import get_shuffle_partitions
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.inbox import Inbox, map_columns_by_header
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.tables import Sheets

JSON_SUFFIXES = (".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz", ".ndjson.gz")
PARQUET_SUFFIXES = (".parquet",)

JSON_PIECE_BYTES = 32 << 20

_ROWS_PER_BATCH = 10_000
_SPLIT_KEY_COLUMNS = ["location", "start"]
_RECORD_COLUMNS = ["location", "source_row_number", "cells"]


def read_json_sheets(
    spark: SparkSession,
    input_path: str,
    scratch: ScratchDir,
    deliveries: DataFrame | None = None,
) -> Sheets:
    """Read the JSON Lines files under ``input_path`` as sheets. A file has a header if any of its objects has that key.

    A line that is not a JSON object is read as a blank row, and its file is flagged as corrupt.
    """
    inbox = Inbox(spark, input_path, JSON_SUFFIXES, scratch, deliveries)
    fields = F.expr(
        "from_json(try_validate_utf8(string(line)), 'map<string,string>')"
    ).alias("fields")
    cells = F.array(*(F.col("fields")[header] for header in SHEET_HEADERS)).alias(
        "cells"
    )
    has_field = [
        F.map_contains_key("fields", header).alias(header) for header in SHEET_HEADERS
    ]
    parsed_df = _read_json_lines(inbox).select(*_SPLIT_KEY_COLUMNS, "place", fields)
    records_df = scratch.keep(
        parsed_df.select(
            *_SPLIT_KEY_COLUMNS,
            "place",
            cells,
            F.isnotnull("fields").alias("is_object"),
            *has_field,
        )
    )
    counts = [F.count("*").alias("rows"), F.count_if("is_object").alias("objects")]
    split_stats_df = scratch.keep(
        records_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
            *counts, *(F.some(name).alias(name) for name in SHEET_HEADERS)
        )
    )
    field_names = F.array(
        *(F.when(F.some(header), header) for header in SHEET_HEADERS)
    ).alias("names")
    corruption_reason = F.when(
        F.sum("objects") < F.sum("rows"), "a line is no JSON object"
    ).alias("damage")

    # Most files have a single split, and rows in the first split can be numbered without a join.
    row_offset = F.sum("rows").over(
        Window.partitionBy("location").orderBy("start")
    ) - F.col("rows")
    split_offsets_df = split_stats_df.select(
        *_SPLIT_KEY_COLUMNS, row_offset.alias("before")
    ).where("start > 0")
    with_offset_df = records_df.where("start = 0").withColumn("before", F.lit(0))
    with_offset_df = with_offset_df.unionByName(
        skew_safe_join(
            records_df.where("start > 0"), split_offsets_df, _SPLIT_KEY_COLUMNS
        )
    )
    row_number = (F.col("before") + F.col("place") + FIRST_DATA_ROW).cast("int")
    rows = with_offset_df.select("location", row_number, "cells")
    return _build_sheets(
        split_stats_df.groupBy("location").agg(field_names, corruption_reason),
        rows,
        inbox.deliveries,
        scratch,
    )


def _read_json_lines(inbox: Inbox) -> DataFrame:
    """Read each non-empty ``line`` with the ``start`` offset of the split it begins in and its index there (``place``)."""
    uri = HadoopFileSystem(inbox.deliveries.sparkSession, inbox.folder).task_uri(
        inbox.folder
    )
    split_bytes = JSON_PIECE_BYTES

    def add_file_sizes(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        arrow_fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            sizes = [
                arrow_fs.get_file_info(f"{base_path}/{location}").size
                for location in batch["location"].to_pylist()
            ]
            yield batch.append_column("size", pa.array(sizes, pa.int64()))

    def read_partition(batches):
        from codecs import BOM_UTF8
        from io import BufferedReader
        from itertools import islice

        import pyarrow as pa
        from pyarrow.fs import FileSystem

        arrow_fs, base_path = FileSystem.from_uri(uri)

        def read_split(location, start, is_packed):
            with arrow_fs.open_input_file(f"{base_path}/{location}") as file:
                file.seek(max(start - 1, 0))
                stream = BufferedReader(
                    pa.CompressedInputStream(file, "gzip") if is_packed else file,
                    1 << 16,
                )
                # Skip a partial first line, which belongs to an earlier split.
                byte_offset, line_index = (
                    start and start - 1 + len(stream.readline()),
                    0,
                )
                while (is_packed or byte_offset < start + split_bytes) and (
                    line := stream.readline()
                ):
                    text = (
                        (line if byte_offset else line.removeprefix(BOM_UTF8))
                        .removesuffix(b"\n")
                        .removesuffix(b"\r")
                    )
                    byte_offset += len(line)
                    if text:
                        yield location, start, line_index, text
                        line_index += 1

        lines = (
            line
            for batch in batches
            for split in batch.to_pylist()
            for line in read_split(**split)
        )
        while chunk := list(islice(lines, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk)), [*_SPLIT_KEY_COLUMNS, "place", "line"]
            )

    files_df = _distinct_locations(inbox).mapInArrow(
        add_file_sizes, "location string, size bigint"
    )
    is_gzipped = F.lower("location").endswith(".gz")
    split_starts = F.sequence(
        F.lit(0), F.when(is_gzipped, 0).otherwise(F.col("size") - 1), F.lit(split_bytes)
    )
    splits_df = files_df.where("size > 0").select(
        "location",
        F.explode(split_starts).alias("start"),
        is_gzipped.alias("is_packed"),
    )
    return _repartition_splits(splits_df).mapInArrow(
        read_partition, "location string, start bigint, place bigint, line binary"
    )


def read_parquet_sheets(
    spark: SparkSession,
    input_path: str,
    scratch: ScratchDir,
    deliveries: DataFrame | None = None,
) -> Sheets:
    """Read the Parquet files under ``input_path`` as sheets. Column types may differ between files.

    Typed values go through the same validation as strings. Timezone-aware timestamps are formatted in UTC,
    so load them with that time zone.
    """
    inbox = Inbox(spark, input_path, PARQUET_SUFFIXES, scratch, deliveries)
    footers_df = scratch.keep(_read_parquet_footers(inbox))
    # Unreadable rows are skipped here and detected below by comparing each file's row count with its footer.
    rows = scratch.keep(_read_parquet_records(inbox, footers_df))
    corruption_reason = F.coalesce(
        "damage",
        F.when(F.col("rows") != F.zeroifnull("count"), "some rows cannot be read"),
    )
    headers = footers_df.join(
        rows.groupBy("location").count(), "location", "left"
    ).withColumn("damage", corruption_reason)
    return _build_sheets(headers, rows, inbox.deliveries, scratch)


def _read_parquet_footers(inbox: Inbox) -> DataFrame:
    """Return each file's ``location`` and footer metadata, or the read error in ``damage``.

    The metadata consists of the ``names`` and Spark types (``kinds``) of the required columns, the row count
    (``rows``), and the row offset of each row group (``starts``).
    """
    uri = HadoopFileSystem(inbox.deliveries.sparkSession, inbox.folder).task_uri(
        inbox.folder
    )

    def read_partition(batches):
        from functools import cache

        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        arrow_fs, base_path = FileSystem.from_uri(uri)

        @cache
        def to_spark_type_json(arrow_type, is_int96):
            try:
                return from_arrow_type(
                    arrow_type, prefer_timestamp_ntz=not is_int96
                ).json()
            except TypeError:
                return StringType().json()

        def read_footer(location):
            try:
                with arrow_fs.open_input_file(f"{base_path}/{location}") as file:
                    metadata = pq.read_metadata(file)
                arrow_types = {
                    field.name: field.type
                    for field in metadata.schema.to_arrow_schema()
                }
            except (OSError, ValueError) as error:
                return location, [], [], 0, [], str(error)
            int96_columns = {
                column.path
                for column in metadata.schema
                if column.physical_type == "INT96"
            }
            names = [name for name in SHEET_HEADERS if name in arrow_types]
            spark_types = [
                to_spark_type_json(arrow_types[name], name in int96_columns)
                for name in names
            ]
            row_counts = [
                metadata.row_group(group).num_rows
                for group in range(metadata.num_row_groups)
            ]
            return (
                location,
                names,
                spark_types,
                metadata.num_rows,
                [0, *accumulate(row_counts)][:-1],
                None,
            )

        for batch in batches:
            yield pd.DataFrame(map(read_footer, batch["location"]))

    footer_ddl = "names array<string>, kinds array<string>, rows bigint, starts array<bigint>, damage string"
    return _distinct_locations(inbox).mapInPandas(
        read_partition, f"location string, {footer_ddl}"
    )


def _read_parquet_records(inbox: Inbox, footers_df: DataFrame) -> DataFrame:
    """Read all readable rows into one column per (header, type) pair, then convert the values to strings in Spark."""
    uri = HadoopFileSystem(footers_df.sparkSession, inbox.folder).task_uri(inbox.folder)
    # Collects only one row per distinct (required header, type) pair across all files.
    header_types = list(
        map(
            tuple,
            footers_df.select(F.inline(F.arrays_zip("names", "kinds")))
            .distinct()
            .collect(),
        )
    )
    value_fields = [
        StructField.fromJson({"name": f"_{i}", "type": json.loads(type_json)})
        for i, (_, type_json) in enumerate(header_types)
    ]
    schema = StructType(
        [*StructType.fromDDL("location string, source_row_number int"), *value_fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        arrow_fs, base_path = FileSystem.from_uri(uri)

        def cast_column(rows, name, arrow_type):
            if name is None:
                return pa.nulls(len(rows), arrow_type)
            return (
                column
                if (column := rows[name]).type == arrow_type
                else column.cast(arrow_type, safe=False)
            )

        def read_row_group(location, names, kinds, group, start):
            file_columns = {
                (name, type_json): name for name, type_json in zip(names, kinds)
            }
            with suppress(OSError, pa.ArrowException), arrow_fs.open_input_file(
                f"{base_path}/{location}"
            ) as file:
                parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
                for rows in parquet_file.iter_batches(
                    _ROWS_PER_BATCH, [group], names, use_threads=False
                ):
                    row_numbers = (
                        np.arange(start, start := start + len(rows), dtype=np.int32)
                        + FIRST_DATA_ROW
                    )
                    cells = [
                        cast_column(rows, file_columns.get(pair), arrow_type)
                        for pair, arrow_type in zip(
                            header_types, arrow_schema.types[2:]
                        )
                    ]
                    yield pa.record_batch(
                        [pa.repeat(location, len(rows)), row_numbers, *cells],
                        schema=arrow_schema,
                    )

        buffer, buffered_rows = [], 0
        for rows in (
            rows
            for batch in batches
            for split in batch.to_pylist()
            for rows in read_row_group(**split)
        ):
            buffer.append(rows)
            if (buffered_rows := buffered_rows + len(rows)) >= _ROWS_PER_BATCH:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
        yield from pa.Table.from_batches(
            buffer, arrow_schema
        ).combine_chunks().to_batches()

    def coalesce_as_string(header: str) -> Column:
        string_columns = [
            (
                format_utc_timestamp(field.name)
                if field.dataType == TimestampType()
                else F.col(field.name).cast("string")
            )
            for (name, _), field in zip(header_types, value_fields)
            if name == header
        ]
        return F.coalesce(*string_columns, F.lit(None).cast("string"))

    row_groups = F.posexplode("starts").alias("group", "start")
    typed_df = _repartition_splits(
        footers_df.select("location", "names", "kinds", row_groups)
    ).mapInArrow(read_partition, schema)
    return typed_df.select(
        "location",
        "source_row_number",
        F.array(*map(coalesce_as_string, SHEET_HEADERS)).alias("cells"),
    )


def _distinct_locations(inbox: Inbox) -> DataFrame:
    return inbox.spread(inbox.deliveries.select("location")).distinct()


def _repartition_splits(splits_df: DataFrame) -> DataFrame:
    return splits_df.repartition(
        get_shuffle_partitions(splits_df.sparkSession), *_SPLIT_KEY_COLUMNS
    )


def _build_sheets(
    headers: DataFrame, rows: DataFrame, deliveries: DataFrame, scratch: ScratchDir
) -> Sheets:
    """Build sheets from rows with cells in ``SHEET_HEADERS`` order, given each file's field ``names`` and ``damage``."""
    header_cells = F.array(
        *(F.when(F.array_contains("names", header), header) for header in SHEET_HEADERS)
    )
    header_rows_df = headers.select("location", F.lit(1), header_cells, "damage").toDF(
        *_RECORD_COLUMNS, "damage"
    )
    return map_columns_by_header(
        header_rows_df.union(rows.withColumn("damage", F.lit(None))),
        deliveries,
        scratch,
    )
