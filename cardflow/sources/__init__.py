"""Sources and sinks: raw tables, landed files, HTTP documents, JDBC and stored tables."""
