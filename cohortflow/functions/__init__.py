"""Column expressions: dates, names, row-state predicates and observation decoding."""
