"""Batch jobs that persist their results in a table store and are safe to rerun."""
