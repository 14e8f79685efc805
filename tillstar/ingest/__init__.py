"""Ingestion of raw sheets into the fact table: cleaning, validation, dimension keys and load modes."""
