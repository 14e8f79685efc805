"""End-to-end pipelines that ingest sheets from a source, update a warehouse and read back the result."""
