"""Tests for the tillstar library."""
