"""DataFrame -> DataFrame operators of the warehouse: normalization, deduplication,
session states, lookups, enrichment and reports."""
