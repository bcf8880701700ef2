"""Account valuation and its derived tables: staging, master, marts and snapshots."""
