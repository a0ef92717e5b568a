"""Column expressions: arithmetic, string parsing, dates, instrument identifiers and time-series windows."""
