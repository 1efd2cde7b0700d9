"""Column expressions: parsing, formatting, lookups and mergeable aggregates."""
