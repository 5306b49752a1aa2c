"""Sources and sinks: tables, newline-delimited JSON, CSV, partitioned writes and shards."""
