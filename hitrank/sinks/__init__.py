"""Delimited-text writers for records and reports."""

__all__ = [
]
