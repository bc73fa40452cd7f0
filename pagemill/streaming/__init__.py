"""Structured Streaming jobs.

Each `start_*` function returns its running query. A job stores its checkpoint in its output folder,
so restarting it on the same folder resumes it. With `interval=None`, a job processes all available
data and terminates; otherwise it runs until it is stopped.
"""
