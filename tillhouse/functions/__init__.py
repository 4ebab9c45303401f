"""Column expressions that implement the warehouse's rules for dates, money and text."""
