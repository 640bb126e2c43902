"""Operators that turn a corpus of raw documents into training data."""
