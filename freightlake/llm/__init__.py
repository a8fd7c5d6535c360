"""Operators that prepare training text: deduplication, scoring, scanning, mixing, encoding."""
