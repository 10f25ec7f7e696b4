"""Streaming and batch jobs for scoring traffic."""
