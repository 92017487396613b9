"""Structured Streaming jobs over postings and employee count records."""
