"""Structured Streaming monitors: metrics on arrival, hourly alerts, duplicates and silent feeds."""
