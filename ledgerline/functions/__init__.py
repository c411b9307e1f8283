"""Column functions: JSON decoding and typed casts."""
