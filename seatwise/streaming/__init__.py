"""Structured Streaming jobs over captured pages, the row log and the network log."""
