"""Column expressions for text cleaning, strict JSON parsing, UTC dates and association statistics."""
