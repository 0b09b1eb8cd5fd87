"""Readers for the log, rule and landing tables, in batch or as streams."""
