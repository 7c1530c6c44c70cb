"""Column expressions for text matching, dates, monetary amounts, JSON and business labels."""
