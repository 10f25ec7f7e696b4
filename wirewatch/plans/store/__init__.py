"""Dashboard queries and maintenance of the prediction store and quarantine table."""
