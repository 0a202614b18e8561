"""Column expressions used by the pipelines."""
