"""Structured Streaming jobs over export files and the line status feed."""
