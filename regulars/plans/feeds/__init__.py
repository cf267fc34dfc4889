"""Jobs that ingest raw feeds and incrementally update stored tables."""
