"""Column -> Column helpers: calendar, text, seeded draws."""
