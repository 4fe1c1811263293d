"""Structured Streaming jobs over the request log and the raw rating lines."""
