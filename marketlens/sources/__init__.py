"""Readers and writers of the marketplace tables."""
