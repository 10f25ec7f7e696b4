"""Detection pipeline steps, run in isolation to inspect their output."""
