"""Structured Streaming jobs over the sale topic: landing, cleaning, live reports, scoring."""
