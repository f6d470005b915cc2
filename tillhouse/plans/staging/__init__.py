"""Typed and flattened models over the raw tables."""
