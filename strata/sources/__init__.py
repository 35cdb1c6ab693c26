"""Sources and sinks: typed table reads, JDBC, named SQL, HTTP fetch, result store."""
