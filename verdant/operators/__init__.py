"""DataFrame operators: numbering, basket handling, causal filters, profiling,
metrics and rollups."""
