"""Structured Streaming jobs over the state-event and incident feeds."""
