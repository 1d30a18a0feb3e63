"""Column expressions: safe arithmetic, calendar months, indicators and statistics."""
