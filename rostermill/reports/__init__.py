"""Read-only reports on deliveries: data quality, header layouts, host reliability and roster changes."""
