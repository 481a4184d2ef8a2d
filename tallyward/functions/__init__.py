"""Column expressions for the cells, labels, periods and measures of the extracts. All run in the JVM."""
