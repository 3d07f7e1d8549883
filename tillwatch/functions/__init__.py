"""Column expressions for dates, text, numbers and business labels."""
