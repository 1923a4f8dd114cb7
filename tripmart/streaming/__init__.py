"""Continuous versions of the trip loads with Structured Streaming."""
