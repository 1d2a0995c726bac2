"""Column expressions: decoding, money, calendar and account helpers, privacy."""
