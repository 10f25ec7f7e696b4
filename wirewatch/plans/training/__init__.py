"""Profiling of labelled records, model training and model selection."""
