"""Column expressions built from Spark's built-in functions: canonical
category text, key-hash draws, two-place rounding, exact time gaps, rule
points and flags."""
