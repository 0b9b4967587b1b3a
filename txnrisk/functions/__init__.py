"""Column expressions. All use built-in Spark SQL functions, except number formatting for alerts."""
