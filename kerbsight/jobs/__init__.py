"""Batch jobs that compose operators and write their results. Every job is safe to rerun after a failure."""
