"""Structured Streaming jobs. All recover after a restart, and none drops late data."""
