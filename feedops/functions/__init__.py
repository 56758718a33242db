"""Column expressions that are shared across the library."""
