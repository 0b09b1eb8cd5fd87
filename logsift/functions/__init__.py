"""Column-level building blocks: patterns, text, header and time functions."""
