"""Column expressions: event predicates, UTC time arithmetic, JSON and CSV decoding."""
