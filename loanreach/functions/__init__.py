"""Column expressions for parsing and normalizing table values. All of them run inside the JVM."""
