"""Operators that turn a text corpus into training data. Nothing else in tickloom depends on this package."""
