"""Column expressions for money, dates, URLs and shop page fields."""
