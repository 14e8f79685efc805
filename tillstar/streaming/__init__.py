"""Structured Streaming jobs that incrementally update warehouse tables as sheets and sales lines arrive."""
