"""Column functions: JVM-side expressions over whole columns (no Python per row)."""
