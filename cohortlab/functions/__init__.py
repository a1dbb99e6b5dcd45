"""Column expressions: numeric parsing and rounding, clinical and regional recodes."""
