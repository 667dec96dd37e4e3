"""Column expressions shared by the operators: periods, weeks, labels, JSON numbers."""
