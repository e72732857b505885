"""Sources and sinks: declared-schema table reads, files, databases and versioned snapshots."""
