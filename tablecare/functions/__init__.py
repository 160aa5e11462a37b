"""Column expressions shared by the operators: names, space, time and ranking."""
