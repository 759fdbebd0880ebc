"""Read-only data quality checks that report issues without modifying any table."""
