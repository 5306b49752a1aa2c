"""Column expressions: name tests, text cleaning, tag rendering, scoring helpers."""
