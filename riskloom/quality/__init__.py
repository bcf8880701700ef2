"""Validation, profiling and run-to-run comparison of the raw tables."""
