"""Structured Streaming jobs.

Each takes a stream and an output directory, which also holds its checkpoints, and returns a running
:class:`~wirewatch.streaming.job.Job`. A job restarted with the same directory resumes without
losing or duplicating rows.
"""
