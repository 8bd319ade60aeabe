"""Reusable plan shapes: chunked ordered scans, deduplication, size-checked broadcasts."""
