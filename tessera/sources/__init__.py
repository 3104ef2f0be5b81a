"""Declared-schema readers for the input tables."""
