"""Batch jobs that publish tables. Each job is idempotent and safe to rerun after an interruption."""
