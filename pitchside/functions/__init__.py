"""Column expressions: result codes, dates and season labels, text formats."""
