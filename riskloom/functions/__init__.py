"""Column expressions shared by the jobs: null-preserving arithmetic, CASE WHEN labelling and CSV parsing."""
