"""Sources and sinks: corpus files, stop-word lists, stored tables, the report."""
