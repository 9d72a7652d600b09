"""Shared test utilities: synthetic tables, row-by-row reference implementations of each job, and assertions."""
