"""Reading raw tables with declared schemas, publishing snapshot tables, loaders and merges."""
