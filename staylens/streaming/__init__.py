"""Structured Streaming jobs over the room-night extract and its change feed."""
