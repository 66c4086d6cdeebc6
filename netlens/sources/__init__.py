"""Sources and sinks: declared schemas, table, configuration and message readers, stage writers."""
