"""Batch jobs that load, repair and audit data from the source service for downstream consumers."""
