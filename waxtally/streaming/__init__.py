"""Structured Streaming versions of the jobs.

Each module has a `start_...` function that takes any streaming DataFrame, and a `stream_...` query that
replays a stored table through it. Sales, polls and commands can arrive days late and must still be processed,
so no stream uses a watermark to drop late rows.
"""
