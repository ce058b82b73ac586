"""Column expressions: strict typing of the quote feed's text fields."""
