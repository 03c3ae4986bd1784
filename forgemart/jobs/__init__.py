"""Batch jobs that update or query the warehouse. All jobs are safe to rerun."""
