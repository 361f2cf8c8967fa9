"""Column expressions and code lists shared across the pipeline."""
