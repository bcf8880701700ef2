"""Field-level lineage for SQL models: upstream tracing and downstream impact analysis."""
