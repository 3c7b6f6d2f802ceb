"""Structured Streaming forms of the jobs.

The same DataFrame transforms as the batch jobs run per micro-batch (stateless
jobs) or as event-time window aggregates with a watermark (the air job and
its sliding means).  Every query has its own checkpoint; outputs are written
per micro-batch id so that a retried batch replaces its own files.
"""
