"""Typed scans of the stored tables."""
