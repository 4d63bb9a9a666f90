"""Column expressions. All of them run in the JVM and never fail on bad data."""
