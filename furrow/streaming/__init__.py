"""Structured Streaming jobs: Claas ingest past the high-water mark, run
sessions, tracker deduplication and stream-stream tracker enrichment."""
