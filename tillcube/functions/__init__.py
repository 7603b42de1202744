"""Column expressions (calendar, money, text) and DataFrame helpers."""
