"""Output sinks, persisted tables and shared scratch storage."""
