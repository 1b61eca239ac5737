"""Column expressions (JVM side) and small per-page Python helpers."""
