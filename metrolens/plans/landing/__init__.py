"""Landing layer: ingest raw files into input tables and parse raw rows into typed records."""
