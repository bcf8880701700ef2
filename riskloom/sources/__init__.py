"""Schema definitions, raw table readers and output tables."""
