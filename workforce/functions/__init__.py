"""Column expressions, the candidate message codec and cleaning rules."""
