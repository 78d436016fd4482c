"""Column expressions used by the operators: parsing, coercion and formatting."""
