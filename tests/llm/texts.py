"""Small test corpora and helpers. All texts, sources and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row rows key body size kept rank pos length count score statistics leader weight position runs n_bytes "
    "sequence_id offset ids piece block slot taken odd.name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 400) for seed in range(1000, 1250))

# Covers nulls in every column, blank and very long texts, ties, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "a"),
    (1, generate_text(1, 60), "en", "a"),
    (2, generate_text(1, 60), None, None),
    (3, None, None, "a"),
    (4, "", "en", "b"),
    (5, " \t\n\x0b\x0c\r", "en", "b"),
    (6, LONG_TEXT, "en", "b"),
    (7, LONG_TEXT + " end", "en", "é"),
    (8, "Ünï cödé 𝔘 \x00 é \x1c 中文 <|endoftext|> </s>", "fr", "é"),
    (-9, "one", "en", ""),
    (10, "lesser text", "en", "a"),
    (10, "the greater text", "en", "a"),
    (None, generate_text(2, 30), "en", "a"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def get_max_text_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the maximum text for each non-null ID, matching how operators keyed by ID deduplicate rows."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def read_table_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(query).fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))
