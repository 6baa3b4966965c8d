"""Data quality checks, blocking quality gates and data profiling."""
