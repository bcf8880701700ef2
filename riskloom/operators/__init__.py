"""Exact, distributed DataFrame operators for data with skewed keys."""
