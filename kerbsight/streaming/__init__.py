"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, a warehouse and a :class:`~kerbsight.streaming.runner.StreamConfig`, and
returns the running query. No job uses a watermark, because frames that arrive hours late must still be counted. On
restart, a job resumes from its checkpoint without losing or duplicating rows.
"""
