"""Operators that prepare a text corpus for LLM training; see this package's README.md."""
