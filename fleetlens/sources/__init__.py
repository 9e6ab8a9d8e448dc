"""Table schemas, readers, storage writers and the gateway CSV ingest."""
