"""Column expressions for parsing, validation and scoring."""
