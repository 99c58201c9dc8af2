"""Column expressions: time, prices, IDs, JSON payloads, text and vectors."""
