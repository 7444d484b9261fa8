"""Column expressions for money, timestamps, calendar attributes, field types, offsets and text."""
