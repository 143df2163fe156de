"""Structured Streaming jobs over live result events and file deliveries."""
