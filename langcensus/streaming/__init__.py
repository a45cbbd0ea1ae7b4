"""Structured Streaming jobs that incrementally update tables from incoming files, pages, records and revisions."""
