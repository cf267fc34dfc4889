"""Incremental ingestion of files with new and corrected records into stored tables."""
