"""Duplicate detection and cleanup for copied files, product variants and seller aliases."""
