"""Column expressions shared by the jobs: JSON parsing, time columns, text rules."""
