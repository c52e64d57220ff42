"""Streaming jobs that consume a source table and incrementally update an output table."""
