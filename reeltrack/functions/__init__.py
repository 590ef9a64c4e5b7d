"""Column expressions: JSON response bodies, lenient dates and request paths."""
