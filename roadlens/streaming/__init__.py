"""Structured Streaming jobs over landed export lines and republished accidents."""
