"""Tests for the tables written by duplicate purges and variant merges, and for duplicate file detection at scale."""

from tests.tables import collect_by_key, line, collect_rows, write_star_schema
from tillstar.duplicates import files
from tillstar.duplicates.files import find_file_clusters
from tillstar.duplicates.names import merge_variants
from tillstar.duplicates.sales import purge_cross_file_duplicates
from tillstar.schema import LINES, PRODUCT_MERGES, PRODUCTS, PURGED_LINES
from tillstar.sources.tables import read_lines, open_working_copy


def test_purge_archives_removed_lines_and_is_idempotent(spark, awkward_dir):
    warehouse = open_working_copy(spark, awkward_dir)
    assert not purge_cross_file_duplicates(warehouse).isEmpty()

    snapshot = warehouse.snapshot()
    all_lines_df = snapshot.read(LINES).union(
        snapshot.read(PURGED_LINES).select(*LINES.columns)
    )
    assert sorted(collect_rows(all_lines_df)) == sorted(
        collect_rows(read_lines(spark, awkward_dir))
    )
    assert (
        purge_cross_file_duplicates(warehouse).isEmpty()
        and warehouse.snapshot().version == snapshot.version
    )


def test_merge_records_surviving_ids_and_is_idempotent(spark, tmp_path):
    # Product 3 is the oldest, and product 9 is missing from the product dimension.
    lines = [line(product=product) for product in (1, 2, 4, 9)]
    warehouse = open_working_copy(
        spark,
        write_star_schema(tmp_path, lines, products=["AB-1", "ab 1", "Ab1", "AB_1"]),
    )
    merge_variants(warehouse)

    snapshot = warehouse.snapshot()
    assert collect_by_key(
        snapshot.read(PRODUCT_MERGES), "product_id", "surviving_id"
    ) == {1: 3, 2: 3}
    assert collect_by_key(snapshot.read(PRODUCTS), "product_id", "product_code") == {
        3: "Ab1",
        4: "AB_1",
    }
    assert collect_by_key(snapshot.read(LINES), "line_id", "product_id") == {
        1: 3,
        2: 3,
        3: 4,
        4: 9,
    }
    assert merge_variants(warehouse).isEmpty()


def test_100k_identical_files_form_one_cluster(spark, tmp_path):
    sales_df = read_lines(
        spark, write_star_schema(tmp_path, [line(price=1), line(price=2)])
    ).drop("source_file")
    duplicates_df = sales_df.selectExpr(
        "*", "explode(CAST(sequence(1, 100000) AS array<string>)) AS source_file"
    )
    assert collect_rows(
        find_file_clusters(duplicates_df).drop("source_file").distinct()
    ) == [(99_999, "1", 100_000, 200_000, 2)]


def test_sales_shared_by_all_near_duplicate_files_are_compared_once(
    spark, tmp_path, monkeypatch
):
    sale_df = read_lines(spark, write_star_schema(tmp_path, [line()])).drop(
        "source_file", "product_id"
    )
    duplicates_df = sale_df.selectExpr(
        "*", "explode(sequence(1, 2000)) AS n"
    ).selectExpr(
        "*",
        "string(n) AS source_file",
        "explode(concat(sequence(1, 500), array(-n, -n - 1))) AS product_id",
    )
    input_row_counts = []
    original_fn = files.shared_item_counts
    monkeypatch.setattr(
        files,
        "shared_item_counts",
        lambda df: input_row_counts.append(df.count()) or original_fn(df),
    )
    assert collect_rows(
        find_file_clusters(duplicates_df).drop("source_file").distinct()
    ) == [(1999, "1", 2000, 1_004_000, 2501)]
    assert input_row_counts == [3 * 2000 - 2]
