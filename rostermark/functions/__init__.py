"""Column expressions shared by the analyses. All use built-in Spark functions."""
