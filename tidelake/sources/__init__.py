"""Table readers, declared schemas, file listings and sinks."""
