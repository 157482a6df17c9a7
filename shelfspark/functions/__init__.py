"""Column expressions, plus HTML parsing and URL resolution helpers that Spark has no built-ins for."""
