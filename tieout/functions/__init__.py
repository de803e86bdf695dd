"""Column expressions for amounts, dates and codes. All of them run in the JVM."""
