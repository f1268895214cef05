"""Column expressions for codes, prices, dates and display text."""
