"""Structured Streaming jobs over the tick feed and the order topic."""
