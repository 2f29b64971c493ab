"""Column expressions: ratios, rounding, calendar helpers, text parsing."""
