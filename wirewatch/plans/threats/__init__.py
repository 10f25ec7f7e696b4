"""Threat analysis by signature, sensor and time."""
