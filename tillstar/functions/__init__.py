"""Shared column expressions for cell parsing, dates, aggregates and validation."""
