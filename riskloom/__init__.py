"""Credit risk, regulatory capital and data governance for a bank's account portfolio, on Spark."""

__version__ = "0.1.0"
