"""Column expressions. They take column names and stay inside the JVM."""
