"""Feed specifications, typed reads and sinks."""
