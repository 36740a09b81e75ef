"""Idempotent incremental updates to stored tables from new batches, safe to retry after an interruption."""
