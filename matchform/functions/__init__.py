"""Column expressions: text parsing, efficiency ratios and betting labels."""
