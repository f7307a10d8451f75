"""Column expressions for access lists, messages, text, JSON and vectors."""
