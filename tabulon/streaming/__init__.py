"""Structured Streaming jobs that keep report totals current as rows arrive."""
