"""Column expressions shared by the operators: date/time, measures, filters and line parsing."""
