"""Readers for the paginated API, file drops, support documents and exported tables."""
