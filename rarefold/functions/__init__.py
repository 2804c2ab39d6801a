"""Column expressions that run in the JVM and support streaming, plus small helpers."""
