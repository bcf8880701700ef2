"""Read-only reports on the valued portfolio at account, customer and book level."""
