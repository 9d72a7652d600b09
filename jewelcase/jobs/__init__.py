"""Batch jobs that update a stored catalogue or write reports. Each is safe to rerun."""
