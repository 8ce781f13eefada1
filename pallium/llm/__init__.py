"""Operators that prepare training text: deduplication, filtering, mixing, search and encoding."""
