"""Readers and writers for stored tables, scratch storage and input directories of delivered sheets."""
