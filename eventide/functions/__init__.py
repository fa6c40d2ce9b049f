"""Column expressions: keys, time conversions, record text and seeded sequences."""
