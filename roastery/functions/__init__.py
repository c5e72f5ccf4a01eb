"""Column expressions: parsing, measures and formatting."""
