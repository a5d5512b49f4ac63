"""Column expressions for text, parsing, scores and time."""
