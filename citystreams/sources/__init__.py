"""Readers for the feed topics and the lookup files."""
