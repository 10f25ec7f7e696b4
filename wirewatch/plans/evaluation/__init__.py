"""Model evaluation for the detector."""
