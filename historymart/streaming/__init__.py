"""Structured Streaming jobs over the change feed and loan deliveries."""
