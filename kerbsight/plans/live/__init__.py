"""Queries that run streaming jobs to completion over a table and read back their output."""
