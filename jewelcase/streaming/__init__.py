"""Structured Streaming jobs that keep the catalogue and its monitoring tables up to date."""
