"""Column expressions (text, dates, numbers, clinical notes) applied across a table."""
