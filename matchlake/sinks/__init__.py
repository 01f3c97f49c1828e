"""Idempotent sinks that write each batch once, even if it is replayed."""
