"""Column expressions: line parsing and tax-id checks."""
