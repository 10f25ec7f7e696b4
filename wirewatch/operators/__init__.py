"""DataFrame transformations.

Row-level operators pass through the columns they do not use, so keys stay attached to each record.
They work in both batch and streaming queries.
"""
