"""Readers and writers for record files, topics, tables and the raw object store."""
