"""Column expressions: parsing, symbols, times, signals, report text and features."""
