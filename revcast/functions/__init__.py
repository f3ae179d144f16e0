"""Column expressions: exact rounding, series unnesting, quality rules, clocks."""
