"""Column expressions shared by the operators: typed JSON fields, strict times, text normalisation."""
