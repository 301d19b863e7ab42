"""Column expressions: calendar attributes, time-of-day parsing, keyword rules and labels."""
