"""DataFrame -> DataFrame operators over log rows, rules and landed lines."""
