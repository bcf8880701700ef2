"""Statistical models of the portfolio, with their splits, features and metrics."""
