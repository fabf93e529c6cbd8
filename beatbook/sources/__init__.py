"""Sources and sinks: tables, text files, topics and stored results."""
