"""Sources and sinks: stored tables, CSV deliveries, JDBC, scoring requests."""
