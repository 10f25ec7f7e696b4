"""Record and message ingestion, and data loss reporting."""
