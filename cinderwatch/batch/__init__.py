"""Idempotent batch jobs that write tables. Each can be rerun after a failure without data loss or duplicates."""
