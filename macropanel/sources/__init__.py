"""Sources and sinks: table definitions, JSON response parsers, the table store and CSV extracts."""
