"""Drift checks and release approvals for code, data and documentation."""
