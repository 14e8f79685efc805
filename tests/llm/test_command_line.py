import pyarrow.parquet as pq

from tillstar.llm.__main__ import main


def test_cli_passes_options_to_job_and_writes_parquet(spark, sample_dir, tmp_path):
    main(
        [
            "document_token_counts",
            sample_dir,
            str(tmp_path / "counts"),
            "--limit",
            "500",
        ]
    )
    counts = pq.read_table(tmp_path / "counts").to_pylist()
    assert {(row["over_limit"], row["n_tokens"] > 500) for row in counts} == {
        (True, True),
        (False, False),
    }
