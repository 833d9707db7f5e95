"""Column expressions for money, dates, text and JSON."""
