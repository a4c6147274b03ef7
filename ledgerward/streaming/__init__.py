"""Structured Streaming jobs over the patient feeds."""
