"""Column expressions: rounding, mergeable statistics, times, text and JSON payloads."""
