"""Structured Streaming jobs over arriving order rows and basket files."""
