"""Operators for preparing text and embedding collections as training data."""
