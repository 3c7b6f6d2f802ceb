"""Column expressions: strict JSON decoding, encoding and per-field rules."""
