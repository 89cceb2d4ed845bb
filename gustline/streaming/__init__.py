"""Structured Streaming jobs for the live feed and incoming snapshot files."""
