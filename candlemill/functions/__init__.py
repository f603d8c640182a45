"""Column expression builders. Each takes column names or SQL strings and is evaluated natively in the JVM."""
