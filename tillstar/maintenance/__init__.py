"""Warehouse maintenance: setup, reset, compaction and materialized rollups."""
