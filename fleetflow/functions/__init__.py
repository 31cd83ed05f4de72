"""Column expressions used by the operators; all run JVM-side."""
