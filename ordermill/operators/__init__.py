"""Table-level operators: preparation steps, lookups and one-row-per-group ranking."""
