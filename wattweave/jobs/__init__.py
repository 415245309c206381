"""Batch jobs that write to a warehouse. Each is idempotent and safe to interrupt."""
