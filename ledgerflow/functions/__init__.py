"""Column expressions shared by the operators: text, time, payload parsing, ranking, hashing."""
