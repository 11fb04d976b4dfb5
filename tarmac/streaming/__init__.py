"""Structured Streaming queries over the flight-event topic."""
