"""Sources and sinks: tables, the post topic and its binary frames."""
