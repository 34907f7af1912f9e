"""Column expressions shared by the operators: value parsing, time and calendar."""
