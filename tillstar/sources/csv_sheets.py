"""Read a directory of CSV sheets with per-file headers and exact row numbers.

Spark's CSV reader maps all files to a single header by position, and it cannot split files with
multiline fields. Files are therefore read as plain text, one input split at a time. The parity of the
preceding quote count determines whether a line starts inside a quoted field. Each split counts its
records for both parities during the scan, and a window over the file's few splits selects the correct
count. This parallelizes a file of any size across many tasks without sorting its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.conditions import first_matching_label
from tillstar.functions.csv_text import has_valid_quoting, parse_csv_record
from tillstar.sources.inbox import Inbox, map_columns_by_header
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.tables import Sheets

CSV_SUFFIXES = (".csv", ".csv.gz")

_SPLIT_KEY = ["location", "split"]
_RECORD_KEY = ["location", "source_row_number"]
_QUOTE_COUNT_EXPR = """octet_length(value) - octet_length(replace(value, '"'))"""


def read_csv_sheets(
    spark: SparkSession,
    input_path: str,
    scratch: ScratchDir,
    deliveries: DataFrame | None = None,
) -> Sheets:
    """Read the CSV files under ``input_path`` as sheets, with every cell as a string.

    ``deliveries`` is the file manifest; see :mod:`tillstar.sources.inbox`. Files missing a required
    header are listed as uploads but produce no rows. A record with a stray or unclosed quote has
    ambiguous boundaries, so it is read as a blank row and its file is flagged as corrupt. The same
    applies to a record with invalid UTF-8, whose names would otherwise be stored garbled.
    """
    inbox = Inbox(spark, input_path, CSV_SUFFIXES, scratch, deliveries)
    records_df = numbered_records(*inbox.scan("text", lineSep="\n"), scratch)
    return map_columns_by_header(
        records_df.withColumn("cells", parse_csv_record(F.col("record"))),
        inbox.deliveries,
        scratch,
    )


def numbered_records(
    lines: DataFrame, location: Column, scratch: ScratchDir
) -> DataFrame:
    """Assemble the lines of a text scan into ``record`` strings with a 1-based ``source_row_number`` per file.

    Corrupt records have ``damage`` set and a null ``record``. Corruption is detected per line, so their
    lines are never aggregated.
    """
    lines = lines.select(
        location.alias("location"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
        F.expr(_QUOTE_COUNT_EXPR).alias("quotes"),
        (~F.col("value").isin("", "\r")).alias("filled"),
    )
    lines = scratch.keep(
        _with_counts_in_split(lines).withColumn(
            "sequence", F.monotonically_increasing_id()
        )
    )

    numbered_df = lines.join(
        scratch.keep(_compute_split_offsets(lines)), _SPLIT_KEY
    ).withColumns(
        {
            "continues": _is_odd("quotes_before + quotes_in_split"),
            "source_row_number": (F.col("records_before") + _record_start_count()).cast(
                "int"
            ),
        }
    )
    numbered_df = numbered_df.withColumn("damage", _corruption_reason())
    corrupt_df = scratch.keep(
        numbered_df.dropna(subset="damage")
        .groupBy(*_RECORD_KEY)
        .agg(F.min("damage").alias("damage"))
    )

    is_multiline = F.col("continues") | _is_odd("quotes")
    fragments_df = _joined(
        numbered_df.filter(is_multiline).join(corrupt_df, _RECORD_KEY, "left_anti"),
        [*_RECORD_KEY, "split"],
        "sequence",
    )
    single_line_df = numbered_df.filter(F.col("filled") & ~is_multiline).join(
        corrupt_df, _RECORD_KEY, "left_anti"
    )
    without_trailing_cr = F.expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return (
        single_line_df.select(*_RECORD_KEY, "value")
        .union(_joined(fragments_df, _RECORD_KEY, "split"))
        .select(*_RECORD_KEY, without_trailing_cr.alias("record"))
        .unionByName(corrupt_df, allowMissingColumns=True)
    )


def _corruption_reason() -> Column:
    ends_in_quotes = F.col("continues") != _is_odd("quotes")
    is_quoting_valid = (F.col("quotes") == 0) | has_valid_quoting(
        F.col("value"), F.col("continues"), ends_in_quotes
    )
    return first_matching_label(
        {
            "not UTF-8": ~F.is_valid_utf8("value"),
            "stray quote": ~is_quoting_valid,
            "unclosed quote": F.col("source_row_number") == F.col("unclosed_record"),
        }
    )


def _joined(lines: DataFrame, key: list[str], order: str) -> DataFrame:
    """Concatenate the lines for each key, sorted by ``order``, into one newline-separated ``value``."""
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "value")))["value"], "\n"
    )
    return lines.groupBy(*key).agg(text.alias("value"))


def _with_counts_in_split(lines: DataFrame) -> DataFrame:
    """Add running counts of quotes and record starts within each split.

    ``quotes_in_split`` counts the quotes before the line. ``starts_if_outside`` and ``starts_if_inside`` count the
    record starts up to and including the line, assuming the split begins outside or inside quotes, respectively.
    A window function could compute the same counts, but would shuffle all the text just to restore the scan order.
    """
    count_columns = ["quotes_in_split", "starts_if_outside", "starts_if_inside"]

    def add_running_counts(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        # A batch may contain several splits, and a split may span batches.
        current_split, running_totals = None, None
        for batch in batches:
            quote_counts = batch["quotes"].to_numpy()
            is_non_empty = batch["filled"].to_numpy(zero_copy_only=False)
            split_ends = np.union1d(
                *(
                    pc.run_end_encode(batch[name]).run_ends
                    for name in ("location", "split")
                )
            )
            counts = np.empty((len(count_columns), len(batch)), np.int64)
            for start, end in zip([0, *split_ends], split_ends):
                split = batch["location"][start], batch["split"][start]
                if split != current_split:
                    current_split = split
                    running_totals = np.zeros((len(count_columns), 1), np.int64)
                split_quotes = quote_counts[start:end]
                split_non_empty = is_non_empty[start:end]
                odd_parity = (
                    running_totals[0] + split_quotes.cumsum() - split_quotes
                ) % 2 == 1
                counts[:, start:end] = running_totals + np.cumsum(
                    [
                        split_quotes,
                        split_non_empty & ~odd_parity,
                        split_non_empty & odd_parity,
                    ],
                    axis=1,
                )
                running_totals = counts[:, [end - 1]]
            counts[0] -= quote_counts
            yield pa.record_batch(
                [*batch.columns, *counts], [*batch.schema.names, *count_columns]
            )

    return lines.mapInArrow(
        add_running_counts,
        lines.withColumns(
            dict.fromkeys(count_columns, F.lit(None).cast("bigint"))
        ).schema,
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return the number of quotes and records preceding each split in its file, and the file's ``unclosed_record``."""
    file_window = Window.partitionBy("location")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max("starts_if_outside").alias("starts_if_outside"),
            F.max("starts_if_inside").alias("starts_if_inside"),
        )
        .withColumn(
            "quotes_before", F.zeroifnull(F.sum("quotes").over(preceding_window))
        )
        .select(
            *_SPLIT_KEY,
            "quotes_before",
            F.zeroifnull(F.sum(_record_start_count()).over(preceding_window)).alias(
                "records_before"
            ),
            F.when(
                F.sum("quotes").over(file_window) % 2 == 1,
                F.sum(_record_start_count()).over(file_window),
            ).alias("unclosed_record"),
        )
    )


def _record_start_count() -> Column:
    return F.when(_is_odd("quotes_before"), F.col("starts_if_inside")).otherwise(
        F.col("starts_if_outside")
    )


def _is_odd(count_expr: str) -> Column:
    return F.expr(f"(({count_expr}) & 1) = 1")
