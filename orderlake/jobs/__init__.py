"""Batch jobs that modify stored tables or publish data. Each job is safe to rerun."""
