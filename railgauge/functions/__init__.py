"""Column expressions for timestamps, JSON text, object keys and quantiles. All run in the JVM."""
